import sys

from stockfeed.cli import main

sys.exit(main())
