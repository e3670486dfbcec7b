"""A client with canned answers, made up for the tests. It logs its calls to files, since it runs in tasks."""

import json
import os
import sys
import time
import uuid
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import TaskContext, cloudpickle

FIELDS = [
    {"name": "Id", "type": "id"},
    {"name": "Name", "type": "string"},
    {"name": "Amount", "type": "currency", "precision": 8, "scale": 1},
    {"name": "Industry", "type": "picklist"},
    {"name": "AnnualRevenue", "type": "currency"},
    {"name": "Employees", "type": "int"},
    {"name": "CallTime", "type": "time"},
    {"name": "CreatedDate", "type": "datetime"},
    {"name": "ModifiedDate", "type": "datetime"},
]


@dataclass
class StubService:
    """``answers`` maps the text of a query to the bodies of its pages.

    ``garbles`` maps the number of a page to what comes instead of it, without a cursor, the first time.
    """

    log: Path
    answers: dict[str, list[str]] = field(default_factory=dict)
    limits: tuple = (None, None)
    name_field: str = "Name"
    garbles: dict[int, str | None] = field(default_factory=dict)

    def __call__(self):
        return self

    def _note(self, *call) -> None:
        self.log.mkdir(exist_ok=True)
        (self.log / f"{uuid.uuid4().hex}.json").write_text(
            json.dumps([os.getpid(), *call])
        )

    def calls(self, kind: str) -> list[list]:
        noted = [json.loads(path.read_text()) for path in self.log.glob("*.json")]
        return sorted(call[2:] for call in noted if call[1] == kind)

    def pids(self, kind: str) -> set[int]:
        noted = [json.loads(path.read_text()) for path in self.log.glob("*.json")]
        return {call[0] for call in noted if call[1] == kind}

    def _first_time(self, event: str) -> bool:
        seen = [event] in self.calls("event")
        self._note("event", event)
        return not seen

    def describe(self, object_name):
        self._note("describe", object_name)
        return FIELDS

    def bounds(self, request):
        self._note("bounds", request.bounds_text())
        return self.limits

    def count(self, request):
        return json.loads(self.answers[request.text()][0])["totalSize"]

    def fetch(self, request, cursor):
        page_no = int(cursor or 0)
        bodies = self.answers[request.text()]
        if "flaky" in bodies[page_no] and self._first_time("dropped connection"):
            raise ConnectionError
        self._note("fetch", request.text(), page_no)
        if page_no in self.garbles and self._first_time(f"garbled page {page_no}"):
            return self.garbles[page_no], None
        return bodies[page_no], str(page_no + 1) if page_no + 1 < len(bodies) else None

    def submit(self, object_name, operation, records):
        """A record's name says what happens to it or to its batch."""
        names = [json.loads(record)[self.name_field] for record in records]
        self._note("submit", operation, names)
        self._note("records", *records)
        if task := TaskContext.get():
            self._note("task", task.stageId(), task.partitionId(), names)
        if "slow" in names:
            time.sleep(1)
        self._note("applied", time.time_ns(), names)
        if "kills the task" in names and self._first_time("killed"):
            os._exit(1)
        if "times out once" in names and self._first_time("timed out"):
            raise TimeoutError("no answer")

        def result(name):
            if name == "invalid" or (
                name == "locked once" and self._first_time("locked")
            ):
                return {"success": False, "errors": [{"message": name}, {}]}
            return {"success": True, "id": f"id of {name}"}

        return [result(name) for name in names if name != "swallowed"]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
