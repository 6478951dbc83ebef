"""Compute company signals incrementally from the hiring facts.

A stream refreshes the same day's signals after every increment, and most companies post nothing in
between. Each refresh therefore stores a watermark of the facts it processed. If facts have only
been appended since then and its snapshot is still current, the next refresh of that day recomputes
only companies with new postings and reuses the other rows. Any other change triggers a full
recompute, as does a new day, because its windows differ.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate
from zlib import crc32

from pyspark.sql import DataFrame

from hirelake.operators.signals import company_signals, update_signals_incrementally
from hirelake.plans.daily_counts import HIRING_FACTS
from hirelake.sources.tables import COMPANIES, COMPANY_SIGNALS
from hirelake.sources.warehouse import Warehouse

_WRITTEN_AS = "signals_written_as"
_FACTS_SEEN = "signals_facts_seen"


def build_signals_from_facts(
    warehouse: Warehouse, as_of: date, first_month: date
) -> DataFrame:
    """Build the full snapshot for ``as_of``. Publish it with ``get_signal_watermarks``."""
    companies = warehouse.read(COMPANIES)
    facts = warehouse.read(HIRING_FACTS, first_month)
    new_facts = _read_new_facts(warehouse, as_of)
    if new_facts is None:
        return company_signals(companies, facts, as_of)
    previous_signals = warehouse.read_partitions(COMPANY_SIGNALS, [as_of])
    return update_signals_incrementally(
        previous_signals, new_facts, companies, facts, as_of
    )


def get_signal_watermarks(warehouse: Warehouse) -> dict[str, int]:
    """Return watermarks recording that the next published signals cover all current facts."""
    checksums = _running_checksums(warehouse.folders(HIRING_FACTS))
    return (
        {_WRITTEN_AS: warehouse.version + 1, _FACTS_SEEN: checksums[-1]}
        if checksums
        else {}
    )


def _read_new_facts(warehouse: Warehouse, as_of: date) -> DataFrame | None:
    """Read facts appended since the day's snapshot, or return ``None`` to force a full recompute."""
    write_prefix = f"write={warehouse.mark(_WRITTEN_AS) or 0:08d}"
    is_snapshot_current = any(
        folder.startswith(write_prefix) and folder.endswith(f"={as_of}")
        for folder in warehouse.folders(COMPANY_SIGNALS)
    )
    folders = warehouse.folders(HIRING_FACTS)
    last_checksum = warehouse.mark(_FACTS_SEEN)
    checksums = _running_checksums(folders)
    if not is_snapshot_current or last_checksum not in checksums:
        return None
    return HIRING_FACTS.load(
        warehouse.spark, warehouse.root, folders[checksums.index(last_checksum) + 1 :]
    )


def _running_checksums(folders: list[str]) -> list[int]:
    """Return a CRC32 for each prefix of ``folders``. Appends preserve them; overwrites do not."""
    return list(
        accumulate(folders, lambda crc, name: crc32(name.encode(), crc), initial=0)
    )[1:]
