"""Quality filtering rules with thresholds calibrated to bound the false rejection rate."""

from quotemill.llm.quality.calibration import Calibration, RiskLimit, calibrate
from quotemill.llm.quality.verdicts import drop_low_quality, quality_verdicts

__all__ = [
    "Calibration",
    "RiskLimit",
    "calibrate",
    "drop_low_quality",
    "quality_verdicts",
]
