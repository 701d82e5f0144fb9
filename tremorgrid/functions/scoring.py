"""Scoring rule that maps a count of recent earthquakes to a risk score and an explanation."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorgrid.functions.times import to_utc, timestamp_lit

# Score bands as (minimum count, score) pairs.
SCORE_BANDS = ((0, 0), (1, 20), (3, 40), (6, 60), (11, 80))


@dataclass(frozen=True)
class ScoreRule:
    lookback_days: int = 14
    min_magnitude: float = 2.5
    bands: tuple[tuple[int, int], ...] = SCORE_BANDS

    @property
    def lookback(self) -> timedelta:
        return timedelta(days=self.lookback_days)

    def is_strong(self, magnitude: str = "mag") -> Column:
        """Check whether an event meets the magnitude threshold. Null if the magnitude is null."""
        return F.col(magnitude) >= self.min_magnitude

    def crosses_threshold(self, old_mag: str, new_mag: str) -> Column:
        """Check whether a magnitude revision crosses the threshold in either direction."""
        return self.is_strong(old_mag).eqNullSafe(True) != self.is_strong(
            new_mag
        ).eqNullSafe(True)

    def is_recent(self, as_of: datetime) -> Column:
        """Check whether an event is in the lookback window. Events after `as_of` are included."""
        return F.col("time_utc") >= timestamp_lit(self.cutoff(as_of))

    def is_counted(self, as_of: datetime) -> Column:
        return self.is_strong() & self.is_recent(as_of)

    def cutoff(self, as_of: datetime) -> datetime:
        return to_utc(as_of) - self.lookback

    def score(self, count: str) -> Column:
        cases = (
            f"WHEN {count} >= {min_count} THEN {score}"
            for min_count, score in reversed(self.bands)
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    def explanation(self, count: str) -> Column:
        count_label = f"""CASE {count}
            WHEN 0 THEN 'No earthquakes'
            WHEN 1 THEN '1 earthquake'
            ELSE concat(CAST({count} AS STRING), ' earthquakes') END"""
        suffix = (
            f" (M>={self.min_magnitude}) detected in last {self.lookback_days} days"
        )
        return F.expr(f"concat({count_label}, '{suffix}')")


DEFAULT_SCORE_RULE = ScoreRule()
