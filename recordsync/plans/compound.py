"""Range plans in which oversized ranges are subpartitioned by record id."""

from dataclasses import dataclass
from itertools import accumulate, pairwise, zip_longest

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when
from pyspark.sql.types import IntegerType, StringType

from recordsync.plans.ranges import RangePlan, literal_array


@dataclass(frozen=True)
class CompoundPlan:
    """A field's ``ranges``, with ascending id boundaries for each range.

    Field boundaries cannot separate records with equal or null values. Ids can, and they are immutable.
    """

    ranges: RangePlan
    id_cuts: tuple[tuple[str, ...], ...] = ()

    def __len__(self) -> int:
        return len(self.ranges) + sum(map(len, self.id_cuts))

    def edges(self) -> list[dict]:
        """Return ``start``, ``end``, ``id_start`` and ``id_end`` for each range; None means unbounded."""
        return [
            {"start": start, "end": end, "id_start": id_start, "id_end": id_end}
            for (start, end), boundaries in zip_longest(
                self.ranges.edges(), self.id_cuts, fillvalue=()
            )
            for id_start, id_end in pairwise((None, *boundaries, None))
        ]

    def range_id(self, key: str) -> Column:
        """Return the index in :meth:`edges` of the range containing each row."""
        outer_range_id = self.ranges.range_id()
        if not any(self.id_cuts):
            return outer_range_id
        offsets = literal_array(
            list(accumulate(map(len, self.id_cuts), initial=0)), IntegerType()
        )
        subplans = (
            (index, RangePlan(key, StringType(), boundaries))
            for index, boundaries in enumerate(self.id_cuts)
            if boundaries
        )
        inner_range_id = coalesce(
            *(
                when(outer_range_id == index, plan.range_id())
                for index, plan in subplans
            ),
            lit(0)
        )
        return outer_range_id + get(offsets, outer_range_id) + inner_range_id

    def to_json(self) -> dict:
        return self.ranges.to_json() | {"id_cuts": self.id_cuts}

    @classmethod
    def from_json(cls, data: dict) -> "CompoundPlan":
        return cls(
            RangePlan.from_json(data), tuple(map(tuple, data.get("id_cuts", ())))
        )
