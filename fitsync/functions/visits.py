"""Business rules for filtering visits and tests and deriving their labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

from fitsync.functions.text import is_non_empty

# Basic tests included in every visit. All other tests are integrative.
BASIC_TEST_IDS = (101, 102, 103, 104, 105, 106, 107, 108, 109, 113)


def is_live() -> Column:
    """Check that the row is not soft-deleted."""
    return col("deleted_at").isNull()


def is_attended() -> Column:
    return col("no_show") == 0


def is_released() -> Column:
    """Check that the judgement was released. A zero date counts as released."""
    return col("release_date").isNotNull()


def is_eligible() -> Column:
    """Check that the visit is eligible for export. Never returns null.

    An eligible visit is not soft-deleted, was attended, has a result and has been released.
    """
    return is_live() & is_attended() & is_non_empty("result") & is_released()


def is_active() -> Column:
    """Check that the employment has no end date. Even a future end date makes it inactive."""
    return col("employment_end").isNull()


def is_integrative() -> Column:
    return ~col("test_id").isin(*BASIC_TEST_IDS)


def job_title() -> Column:
    """Return the employment's title, even if empty, falling back to the job role's when null."""
    return coalesce("duty_alias", "duty_description")


def full_name() -> Column:
    """Concatenate name and surname without trimming. Returns null if either is null."""
    return concat("name", lit(" "), "surname")
