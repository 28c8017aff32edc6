"""Commit metadata that tracks a warehouse's load progress and settings."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import NamedTuple

from asknown.days import ONE_DAY
from asknown.rules import DEFAULT_RULES, Rules
from asknown.sources.files import CommitRecords
from asknown.sources.layout import Layout


class StateLayer(NamedTuple):
    """A folder with the latest event per key among those ingested after the previous layer, up to `through`."""

    folder: str
    through: date


@dataclass(frozen=True)
class Progress:
    """Load progress as of the last commit. History partitions after `loaded_through` are ignored.

    While closed days are being reloaded, `reopened_through` is the last of them. Days before
    `replayable_from` have expired and can't be reloaded.
    """

    commit_number: int = 0
    loaded_through: date | None = None
    reopened_through: date | None = None
    replayable_from: date | None = None
    state_layers: tuple[StateLayer, ...] = ()
    batch_log: str | None = None
    rules: Rules = DEFAULT_RULES
    layout: Layout | None = None

    @classmethod
    def read(cls, commit_log: CommitRecords) -> Progress:
        commit_number, record = commit_log.last()
        if not record:
            return cls()
        if "replayable_from" not in record:
            raise ValueError(
                "the warehouse was written by version 0.1; load the feeds into a new folder"
            )
        rules = record["rules"]
        former_statuses = tuple(
            (date.fromisoformat(day), tuple(statuses))
            for day, statuses in rules["former_statuses"]
        )
        date_fields = ("loaded_through", "reopened_through", "replayable_from")
        return cls(
            commit_number=commit_number,
            **{
                name: record[name] and date.fromisoformat(record[name])
                for name in date_fields
            },
            state_layers=tuple(
                StateLayer(folder, date.fromisoformat(day))
                for folder, day in record["state_layers"]
            ),
            batch_log=record["batch_log"],
            rules=Rules(
                rules["item_link"], tuple(rules["cancelled_statuses"]), former_statuses
            ),
            layout=record["layout"] and Layout(**record["layout"]),
        )

    def commit(self, commit_log: CommitRecords) -> Progress:
        """Commit this progress, unless another writer has committed since it was read (optimistic concurrency)."""
        new_progress = replace(self, commit_number=self.commit_number + 1)
        commit_log.append(self.commit_number, asdict(new_progress))
        return new_progress

    @property
    def first_open_day(self) -> date | None:
        """The next day to load, or None if nothing is loaded."""
        return self.loaded_through and self.loaded_through + ONE_DAY

    @property
    def published_through(self) -> date | None:
        """The last day published to readers, even if it is currently reopened."""
        return self.reopened_through or self.loaded_through

    def reopened_from(self, day: date | None) -> Progress:
        """Return a copy with the days from `day` on, or all days if None, reopened for reloading."""
        return replace(
            self,
            loaded_through=day and day - ONE_DAY,
            reopened_through=self.published_through,
        )

    def rules_with(self, new_rules: Rules | None) -> Rules:
        """Combine the recorded rules for published days with `new_rules`, if given, for subsequent days."""
        if new_rules and self.published_through:
            return self.rules.followed_by(new_rules, self.published_through)
        return new_rules or self.rules

    def continued_with(self, new_rules: Rules | None) -> Progress:
        """Return a copy that applies `new_rules`, if given, to subsequent days.

        Stored data depends on the item join key, so changing that key requires a full replay.
        """
        if (
            new_rules
            and self.loaded_through
            and new_rules.item_link != self.rules.item_link
        ):
            raise ValueError(
                f"the warehouse links items by {self.rules.item_link}; replay all days to change that"
            )
        return replace(self, rules=self.rules_with(new_rules))

    def is_closed(self, day: date) -> bool:
        return self.loaded_through is not None and day <= self.loaded_through
