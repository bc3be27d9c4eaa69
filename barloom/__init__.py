"""Price-bar analytics on Spark: ingest CSV files, load bars, align timeframes and append indicators."""

from barloom.jobs.ingest import (
    IngestReport,
    RejectedLinesError,
    ingest_all,
    ingest_bars,
)
from barloom.operators.align import AlignmentReport, align_daily, research_frame
from barloom.operators.asof import asof_join
from barloom.operators.indicators import (
    Atr,
    BarChanges,
    Ema,
    Macd,
    Rsi,
    Sma,
    add_atr,
    add_ema,
    add_indicators,
    add_macd,
    add_rsi,
    add_sma,
    ewm_mean,
)
from barloom.session import build_session
from barloom.sources.store import BarStore, load_bars

__all__ = [
    "AlignmentReport",
    "Atr",
    "BarChanges",
    "BarStore",
    "Ema",
    "IngestReport",
    "Macd",
    "RejectedLinesError",
    "Rsi",
    "Sma",
    "add_atr",
    "add_ema",
    "add_indicators",
    "add_macd",
    "add_rsi",
    "add_sma",
    "align_daily",
    "asof_join",
    "build_session",
    "ewm_mean",
    "ingest_all",
    "ingest_bars",
    "load_bars",
    "research_frame",
]
