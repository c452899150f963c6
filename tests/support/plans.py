"""Look at physical plans."""

import contextlib
import io

from pyspark.sql import DataFrame


def explain_plan(frame: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain(mode)
    return output.getvalue()
