"""Writers that replace a published output only after the new version is fully written."""
