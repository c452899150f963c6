"""Exact substring deduplication: rank suffixes to remove passages found in earlier documents.

Ranking the suffix at every byte would shuffle a hundred times the corpus size. Instead,
``screening`` first filters out provably unique text, and ``stretches`` splits the rest into
segments. ``prefix_doubling`` ranks each segment's first suffix up to the segment's end, which
resolves all windows of any segment that also occurs in an earlier document. ``sifting`` prunes the
provably unique windows of the other segments, and all their remaining suffixes are ranked.
``removal`` then deletes the duplicate spans.

Hashes are only used to co-locate rows and prune unique ones. Bytes are removed on ranks alone.
"""

from stockfeed.llm.suffix_dedup.removal import remove_repeats

__all__ = ["remove_repeats"]
