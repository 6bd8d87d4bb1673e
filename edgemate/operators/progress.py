"""Track the progress of a matching run and determine the phase of its next round."""

from dataclasses import dataclass, replace

INITIAL = "initial"
RANDOM = "random"
GREEDY = "greedy"

DEFAULT_FALLBACK_AFTER = 3


@dataclass(frozen=True)
class Round:
    """A completed round. Round numbers start at 1 within each phase."""

    phase: str
    number: int
    matched: int


@dataclass(frozen=True)
class Progress:
    """Round counters and fallback state of a matching run.

    The run switches from random to greedy rounds after ``fallback_after`` consecutive rounds
    without a match. Use 0 for greedy rounds only, or ``None`` for random rounds only.
    """

    fallback_after: int | None = DEFAULT_FALLBACK_AFTER
    random_rounds: int = 0
    greedy_rounds: int = 0
    empty_streak: int = 0

    @property
    def next_round(self) -> tuple[str, int]:
        should_fall_back = (
            self.fallback_after is not None and self.empty_streak >= self.fallback_after
        )
        if should_fall_back or self.greedy_rounds:
            return GREEDY, self.greedy_rounds + 1
        return RANDOM, self.random_rounds + 1

    def after(self, matched_count: int) -> "Progress":
        """Return the updated progress after the next round matches ``matched_count`` pairs."""
        phase, round_number = self.next_round
        if phase == GREEDY:
            return replace(self, greedy_rounds=round_number)
        empty_streak = 0 if matched_count else self.empty_streak + 1
        return replace(self, random_rounds=round_number, empty_streak=empty_streak)
