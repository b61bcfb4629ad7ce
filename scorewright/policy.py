"""Grading policy: the assessed items, their weights and the letter scale.

Every scoring operator takes a :class:`GradingPolicy`.  The defaults reproduce
the course's published rules; the options switch on the documented variants
(a true mean of homework ratios, rounding before the ceiling, tolerant keys).
"""

from __future__ import annotations

from dataclasses import dataclass

HOMEWORK = "homework"
EXAM = "exam"
QUIZ = "quiz"

TOTAL_OVER_COUNT = "total_over_count"
MEAN_OF_RATIOS = "mean_of_ratios"


@dataclass(frozen=True)
class GradingPolicy:
    """Immutable description of how a course is graded.

    ``homework_average`` chooses how the homework "average" is formed:
    ``total_over_count`` divides the overall points ratio by the number of
    homeworks (the published rule), ``mean_of_ratios`` takes the mean of the
    per-homework ratios.  ``round_digits`` rounds the final score before the
    ceiling so that floating-point noise cannot lift a student to the next
    percent; ``None`` keeps the raw double.
    """

    n_homeworks: int = 10
    n_exams: int = 3
    # Maximum points of quiz 1 to quiz 5.
    quiz_max_points: tuple[int, ...] = (11, 15, 17, 14, 12)
    # Weights of exam 1 to exam 3, then of the quiz score and the homework score.
    exam_weights: tuple[float, ...] = (0.05, 0.1, 0.15)
    quiz_weight: float = 0.30
    homework_weight: float = 0.4
    # Lowest ceiling percentage for each letter, best letter first; below all: F.
    letter_scale: tuple[tuple[int, str], ...] = ((90, "A"), (80, "B"), (70, "C"), (60, "D"))
    lowest_letter: str = "F"
    homework_average: str = TOTAL_OVER_COUNT
    round_digits: int | None = None

    def __post_init__(self) -> None:
        if self.homework_average not in (TOTAL_OVER_COUNT, MEAN_OF_RATIOS):
            raise ValueError(f"unknown homework_average {self.homework_average!r}")
        if len(self.exam_weights) != self.n_exams:
            raise ValueError("one weight per exam is required")
        if not self.quiz_max_points:
            raise ValueError("at least one quiz is required")
        thresholds = [t for t, _ in self.letter_scale]
        if thresholds != sorted(thresholds, reverse=True):
            raise ValueError("letter_scale must list thresholds from high to low")

    @property
    def n_quizzes(self) -> int:
        return len(self.quiz_max_points)

    @property
    def quiz_total_max(self) -> int:
        return sum(self.quiz_max_points)

    def homework_items(self) -> list[str]:
        return [f"homework_{n}" for n in range(1, self.n_homeworks + 1)]

    def exam_items(self) -> list[str]:
        return [f"exam_{n}" for n in range(1, self.n_exams + 1)]

    def quiz_items(self) -> list[str]:
        return [f"quiz_{n}" for n in range(1, self.n_quizzes + 1)]

    def graded_items(self) -> list[str]:
        """Items stored in the homework/exam export: homework first, then exams."""
        return self.homework_items() + self.exam_items()

    def with_options(self, **changes) -> GradingPolicy:
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return GradingPolicy(**values)


DEFAULT_POLICY = GradingPolicy()
