"""Configuration for the feed job and the jobs that read dBASE files."""

import calendar
from dataclasses import dataclass, replace
from datetime import date

from stockfeed.functions.cells import encoding_of

WEB_BRANCHES = ("A", "G")
CURRENT_SEASON = "S19"
FAMILIES_PER_CHUNK = 5000
# Files that Spark cannot split are read in slices of this size.
SLICE_BYTES = 4 << 20

# Attribute groups in the attribute code table.
MATERIAL_ATTRIBUTE = "REM1"
FIT_ATTRIBUTE = "REM2"

# Default as-of date for date-dependent reports.
BUSINESS_DATE = date(2019, 3, 18)


@dataclass(frozen=True)
class FeedConfig:
    """Feed content and publishing settings.

    The defaults reproduce the legacy feed, including its quirks. Each of the last five options
    fixes one quirk; ``corrected`` enables them all.

    Attributes:
        season: Styles in this season get a sort date one year later, so the shop lists them first.
        branches: The branches whose stock is sold online.
        chunk_size: Style-colours per file, or None for a single file.
        skip_weekdays: Weekdays on which the job is skipped (Monday is 0).
        strict: Refuse to publish if a style in the feed has no delivery date.
        loose_keys: Match keys regardless of ASCII case and trailing spaces.
        dedupe_listed: Deduplicate listed styles so that each style's stock is counted once.
        clamp_negative: Publish 0 (out of stock) when held stock exceeds gross stock.
        parent_flag_from_sizes: Flag a parent as in stock only if one of its sizes is.
        rem2_group: The attribute group used to look up the fit name.
        drop_malformed_skus: Drop style-colours with no parent SKU or no sizes.
    """

    season: str = CURRENT_SEASON
    branches: tuple[str, ...] = WEB_BRANCHES
    chunk_size: int | None = None
    skip_weekdays: tuple[int, ...] = (int(calendar.SUNDAY),)
    strict: bool = False
    loose_keys: bool = False
    dedupe_listed: bool = False
    clamp_negative: bool = False
    parent_flag_from_sizes: bool = False
    rem2_group: str = MATERIAL_ATTRIBUTE
    drop_malformed_skus: bool = False

    def __post_init__(self) -> None:
        if not self.branches:
            raise ValueError("the feed needs at least one branch")
        if self.chunk_size is not None and self.chunk_size < 1:
            raise ValueError(f"chunk_size must be positive, not {self.chunk_size}")

    def runs_on(self, run_date: date) -> bool:
        return run_date.weekday() not in self.skip_weekdays

    def corrected(self) -> "FeedConfig":
        """Return a copy of this config with all corrections enabled."""
        return replace(
            self,
            dedupe_listed=True,
            clamp_negative=True,
            parent_flag_from_sizes=True,
            rem2_group=FIT_ATTRIBUTE,
            drop_malformed_skus=True,
        )


@dataclass(frozen=True)
class DbaseOptions:
    """Options for reading the stock system's dBASE directory.

    Attributes:
        code_page: Code page for all text, such as 437, 850 or 1252. The files do not declare it.
        memo_tables: Also accept tables that have a memo file (version byte 0x83).
        read_attempts: Maximum number of attempts when files are modified during a read.
        settle_seconds: Time to wait between attempts, and for an invalid file to change.
        verify_seconds: Interval at which the refresh job compares files even if their timestamps
            and sizes are unchanged. Network shares can report stale file metadata.
        slice_bytes: Size of each block of records that is compared and decoded as a unit.
    """

    code_page: int = 1252
    memo_tables: bool = False
    read_attempts: int = 3
    settle_seconds: float = 0.5
    verify_seconds: float = 60.0
    slice_bytes: int = SLICE_BYTES

    def __post_init__(self) -> None:
        encoding_of(self.code_page)
        if min(self.read_attempts, self.slice_bytes) < 1 or self.settle_seconds < 0:
            raise ValueError(
                "attempts and slices must be at least 1, and no wait negative"
            )

    @property
    def encoding(self) -> str:
        return encoding_of(self.code_page)


DEFAULT_CONFIG = FeedConfig()
DEFAULT_DBASE = DbaseOptions()
