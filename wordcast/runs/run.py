"""Directory layout of a run, and the completion markers that distinguish committed from partial output.

    <root>/<run id>/settings.json
    <root>/<run id>/C0                       the corpus total
    <root>/<run id>/<step>/attempt-<id>/     `output` and `quarantine` of one step attempt
    <root>/<run id>/<step>/FINISHED          marker containing the name of the successful attempt

Nothing is overwritten or deleted. Failed attempts are left in place, and each retry writes to a new directory.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import takewhile

from pyspark.sql import SparkSession

from wordcast.functions.text import HEBREW
from wordcast.operators.ranking import validate_tie_mode
from wordcast.sources.corpus import check_format
from wordcast.sources.files import HadoopFileSystem

STEPS = ("count", "join", "calculate", "sort")


@dataclass(frozen=True)
class RunSettings:
    """Input and processing settings, saved with the run so that it can be restarted from its id alone.

    `count_field` is the index of the tab-separated weight field; in a five-field yearly corpus, field 1 is the year
    and field 2 is the match count. `strict` fails on a malformed line instead of quarantining it. Set `ties` to
    'collapse' to deduplicate rows on context and probability.
    """

    corpus: str | None = None
    file_format: str = "text"
    count_field: int = 1
    alphabet: str = HEBREW
    strict: bool = False
    ties: str = "keep"
    single_file: bool = True

    def __post_init__(self) -> None:
        check_format(self.file_format)
        validate_tie_mode(self.ties)
        if self.count_field < 1:
            raise ValueError(
                "count_field must be at least 1, since field 0 is the n-gram"
            )


@dataclass(frozen=True)
class StepAttempt:
    folder: str

    @property
    def output(self) -> str:
        return f"{self.folder}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"


class Run:
    """Manage the directory and step state of one run. A new `run_id` is generated if none is given."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.run_id = run_id or uuid.uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.run_id):
            raise ValueError(
                f"a run id is letters, digits, dots, hyphens and underscores, not {run_id!r}"
            )
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{self.run_id}"
        self.files = HadoopFileSystem(spark, self.folder)
        self.total_path = f"{self.folder}/C0"
        self._settings_path = f"{self.folder}/settings.json"

    def settings(self) -> RunSettings:
        if not self.files.exists(self._settings_path):
            return RunSettings()
        return RunSettings(**json.loads(self.files.read_note(self._settings_path)))

    def configure(self, settings: RunSettings) -> Run:
        """Save the settings, raising `ValueError` if the run already has different ones."""
        if not self.files.exists(self._settings_path):
            self.files.create_note(
                self._settings_path, json.dumps(asdict(settings), indent=2)
            )
        elif self.settings() != settings:
            raise ValueError(
                f"run {self.run_id} was started with other settings: {self.settings()}"
            )
        return self

    def is_finished(self, step: str) -> bool:
        return self.files.exists(self._marker(step))

    def open_steps(self) -> list[str]:
        """Return the pending steps after the last finished step."""
        return list(
            takewhile(lambda step: not self.is_finished(step), reversed(STEPS))
        )[::-1]

    def finished(self, step: str) -> StepAttempt:
        """Return the successful attempt for a step."""
        if not self.is_finished(step):
            raise FileNotFoundError(
                f"run {self.run_id} has not finished its {step} step"
            )
        return StepAttempt(
            f"{self.folder}/{step}/{self.files.read_note(self._marker(step)).strip()}"
        )

    @contextmanager
    def attempt(self, step: str) -> Iterator[StepAttempt]:
        """Yield a new attempt for a step, and write the completion marker if the block exits without an error."""
        if self.is_finished(step):
            raise FileExistsError(
                f"run {self.run_id} has already finished its {step} step"
            )
        attempt_name = f"attempt-{uuid.uuid4().hex}"
        yield StepAttempt(f"{self.folder}/{step}/{attempt_name}")
        self.files.create_note(self._marker(step), f"{attempt_name}\n")

    def _marker(self, step: str) -> str:
        if step not in STEPS:
            raise ValueError(f"the step must be one of {STEPS}, not {step!r}")
        return f"{self.folder}/{step}/FINISHED"
