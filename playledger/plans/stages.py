"""Checkpoint multi-stage jobs so they can resume after an interruption."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count

from playledger.sources.files import Folder
from playledger.sources.scratch import work_sets
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_ARGUMENTS, _END = "arguments.json", "end"


@dataclass(frozen=True)
class Run:
    """A numbered run of a job. Its `arguments` are persisted so a restart can reuse them."""

    warehouse: Warehouse
    name: str
    arguments: Mapping[str, object]

    @classmethod
    def history(cls, warehouse: Warehouse, job: str) -> list[Run]:
        """Return all started runs of a job, oldest first. Only the last can be unfinished."""
        runs = []
        for run_number in count(1):
            journal = _journal_folder(warehouse, f"{job}-{run_number}")
            if not journal.has(_ARGUMENTS):
                return runs
            arguments = json.loads(journal.read_text(_ARGUMENTS))
            runs.append(cls(warehouse, f"{job}-{run_number}", arguments))

    @classmethod
    def due(cls, warehouse: Warehouse, job: str, **arguments: object) -> Iterator[Run]:
        """Yield the pending runs: any interrupted run, then a new run with these arguments.

        No new run is created if the interrupted run has the same arguments.
        """
        runs = cls.history(warehouse, job)
        if runs and not runs[-1].is_finished():
            yield runs[-1]
            if runs[-1].arguments == arguments:
                return
        run_name = f"{job}-{len(runs) + 1}"
        _journal_folder(warehouse, run_name).create_text(
            _ARGUMENTS, json.dumps(arguments)
        )
        yield cls(warehouse, run_name, arguments)

    def is_finished(self) -> bool:
        return _journal_folder(self.warehouse, self.name).has(_END)

    def work_set(self, name: str) -> Table:
        """Return a staging table shared across retries of the run. Pass it to `finish` to drop."""
        return Table(
            self.warehouse.spark, f"{self.warehouse.run_folder(self.name)}/{name}"
        )

    def finish(
        self, stages: Mapping[str, Callable[[], object]], *staging_tables: Table
    ) -> None:
        """Run the stages in order, skipping those completed by an earlier attempt.

        A failure can occur after a stage completes but before its marker is written, so each stage
        must be idempotent on immediate retry.
        """
        journal = _journal_folder(self.warehouse, self.name)

        def drop_staging_tables() -> None:
            for table in staging_tables:
                table.drop()

        for stage_name, run_stage in {**stages, _END: drop_staging_tables}.items():
            if journal.has(stage_name):
                logger.info("%s: %s was finished earlier", self.name, stage_name)
                continue
            logger.info("%s: starting %s", self.name, stage_name)
            with work_sets():
                run_stage()
            journal.create_text(stage_name, "")


def _journal_folder(warehouse: Warehouse, run_name: str) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.run_folder(run_name)}/journal")
