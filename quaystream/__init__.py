"""Container-terminal sensor telemetry on Spark: validation, anomaly rules,
keyed state, lake tiers, reports and streaming ingestion as DataFrame operators."""

from quaystream.config import DEFAULT_CONFIG, TerminalConfig

# Part of every default lake folder name, so a new release never resumes from a
# streaming checkpoint or state snapshot written by an incompatible one.
__version__ = "0.1.0"

__all__ = ["DEFAULT_CONFIG", "TerminalConfig", "__version__"]
