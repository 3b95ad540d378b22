"""Jobs that build membership lists from feed snapshots, store them and track their history."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybars.conventions import SCHEMES
from daybars.market import Market
from daybars.operators import membership, working_set
from daybars.period import STUDY_WINDOW
from daybars.plans.together import run_together
from daybars.sources.workspace import LIST_COLUMNS, Workspace


class ListStore:
    """Stores one membership list per scheme. ``edition`` namespaces sets of lists within a workspace."""

    def __init__(self, ws: Workspace, edition: str = "current") -> None:
        self._table = partial(ws.member_list, edition=edition)

    def build(
        self,
        constituents: DataFrame,
        catalogue: DataFrame,
        schemes: Iterable[str],
        as_of: date | None = None,
    ) -> None:
        """Overwrite the given schemes' lists with their members as of a date (default: today)."""
        members = membership.members_as_of(
            constituents, catalogue, as_of or date.today()
        )
        write_tasks = (
            partial(self.store, scheme, members.filter(col("scheme") == scheme))
            for scheme in schemes
        )
        run_together(members.sparkSession, *write_tasks)

    def initialise(
        self, constituents: DataFrame, catalogue: DataFrame, as_of: date | None = None
    ) -> None:
        """Build only the lists that are missing or partially written. Stored lists never expire."""
        if missing_schemes := [
            scheme for scheme in SCHEMES if not self._table(scheme).exists()
        ]:
            self.build(constituents, catalogue, missing_schemes, as_of)

    def store(self, scheme: str, members: DataFrame) -> None:
        """Overwrite one scheme's list. Externally sourced lists may omit ``snapshot_date``."""
        self._table(scheme).replace(
            members.select([name for name in LIST_COLUMNS if name in members.columns])
        )

    def read(self, *schemes: str) -> DataFrame:
        """Read and union the stored lists for the given schemes."""
        return membership.union_member_lists(
            {scheme: self._table(scheme).read() for scheme in schemes}
        )


def build_membership(
    spark: SparkSession,
    data_dir: str,
    day: date | None = STUDY_WINDOW.end,
    workspace: str | None = None,
) -> DataFrame:
    """Build and store one list per catalogue scheme as of ``day``; None means today."""
    market = Market(spark, data_dir)
    list_store = ListStore(Workspace.open(spark, workspace))
    catalogue = market.table("sector_catalogue")
    schemes = sorted(
        {
            *SCHEMES,
            *(row.scheme for row in catalogue.select("scheme").distinct().collect()),
        }
    )
    list_store.build(market.table("constituents"), catalogue, schemes, day)
    return list_store.read(*schemes)


def initialise_membership(
    spark: SparkSession,
    data_dir: str,
    day: date | None = STUDY_WINDOW.end,
    workspace: str | None = None,
) -> DataFrame:
    """Build any missing lists as of ``day``, then return the workspace's three stored lists."""
    market = Market(spark, data_dir)
    list_store = ListStore(Workspace.open(spark, workspace))
    list_store.initialise(
        market.table("constituents"), market.table("sector_catalogue"), day
    )
    return list_store.read(*SCHEMES).drop("snapshot_date")


def sector_constituents(
    spark: SparkSession,
    data_dir: str,
    day: date = STUDY_WINDOW.end,
    sector: str | None = None,
) -> DataFrame:
    """Return the feed's constituents for one or all sectors as of ``day``, without storing them."""
    market = Market(spark, data_dir)
    members = membership.members_as_of(
        market.table("constituents"), market.table("sector_catalogue"), day
    )
    return members if sector is None else members.filter(col("sector") == sector)


def non_st_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry members eligible for reports: those with a name and no special treatment (ST) marker."""
    return working_set.non_st_members(Market(spark, data_dir).industry)


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validity periods tracking additions, removals and name changes, such as gaining the ST marker."""
    market = Market(spark, data_dir)
    return membership.membership_history(
        market.table("constituents"), market.table("sector_catalogue")
    )
