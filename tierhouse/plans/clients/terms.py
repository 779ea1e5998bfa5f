"""Constants and target table setup shared by all client jobs."""

from tierhouse.operators.replay import ReplayedTable
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.raw import read_raw
from tierhouse.sources.tables import Table

CLIENTS = "merge_clients"
UPDATES = "merge_clients_update"
FEED = "client_feed"
CLIENT_KEY = ("client_id",)
DETAIL_COLUMNS = ("name", "email", "city")

# Deduplication order for a client's changes: the latest timestamp wins, with ties going to the last one logged.
CHANGE_ORDER = ("changed_at", "change_id")


def get_clients_replay_table(
    lake: Lakehouse, data_dir: str, start_over: bool = False
) -> ReplayedTable:
    """Return the silver client table, including replayed batches not yet merged into its base.

    It is initialized from the raw table only on first use or if `start_over` is set, so merges accumulate.
    """
    base, changes, origins = (
        lake.silver(f"{CLIENTS}{suffix}") for suffix in ("", "_changes", "_origins")
    )
    clients = ReplayedTable(
        base,
        changes,
        origins,
        f"{base.name}_current",
        CLIENT_KEY,
        ("batch_no", *CHANGE_ORDER),
    )
    if start_over or not base.exists():
        clients.fold().replace(read_raw(lake.spark, data_dir, CLIENTS))
    return clients


def prepare_clients_table(lake: Lakehouse, data_dir: str) -> Table:
    """Return the silver client table ready for a merge, after flushing changes buffered by an interrupted replay."""
    return get_clients_replay_table(lake, data_dir).fold()
