"""Per-event content fields derived from raw playback columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_completion(position: str = "position", duration: str = "duration") -> Column:
    """Played fraction ``(position ms / 1000) / duration s``, rounded half-up to 2 places.

    Computed in exact decimal arithmetic; NULL when either input is NULL or the
    duration is 0.  Values above 1 (position past the end) are kept.
    """
    # decimal(20,0) / decimal(23,0) keeps 18 fractional digits, far more than the
    # distance of any such ratio from a rounding half, so the rounding is exact.
    pos = F.col(position).cast("decimal(20,0)")
    dur = F.col(duration).cast("decimal(20,0)") * F.lit(1000).cast("decimal(4,0)")
    frac = F.when(dur != 0, pos / dur)
    return F.round(frac, 2).cast("double")


def program_id(content_type: str = "content_type", series: str = "content_series_id", content: str = "content_id") -> Column:
    """Series id for an episode (exact 'EPISODE'), otherwise the content id."""
    return F.when(F.col(content_type) == F.lit("EPISODE"), F.col(series)).otherwise(F.col(content))


def start_video_content_id(series: str = "content_series_id", content: str = "content_id") -> Column:
    """Series id when present, else the content id."""
    return F.coalesce(F.col(series), F.col(content))
