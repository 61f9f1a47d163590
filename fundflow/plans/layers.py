"""Silver-layer jobs that write: current rows with quarantined copies, validated events.

Each writes into folders it is given (which must not exist yet) and returns a small report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundflow.operators import staging
from fundflow.sources.workspace import join_path

# Re-delivered tables and the key whose latest version is current.
REDELIVERED = {"app_users": "user_id", "referrals": "referral_id",
               "purchases": "purchase_id", "app_events": "event_id"}


def write_current_rows(raw: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write current rows (all columns) and superseded copies per table; report the counts.

    Current rows go to ``current/<table>``, superseded rows to ``quarantine/<table>``.
    """
    for name, key in REDELIVERED.items():
        staging.current_rows(raw[name], key).write.mode("errorifexists").parquet(
            join_path(out_root, "current", name))
        staging.superseded_rows(raw[name], key).write.mode("errorifexists").parquet(
            join_path(out_root, "quarantine", name))
    return staging.dedup_report({n: (raw[n], k) for n, k in REDELIVERED.items()})


def write_validated_events(app_events: DataFrame, out_root: str) -> DataFrame:
    """Write passing events to ``clean`` and failing ones with a reason to ``quarantine``;
    returns the quarantined rows as written."""
    clean, bad = staging.split_bad_events(app_events)
    clean.write.mode("errorifexists").parquet(join_path(out_root, "clean"))
    path = join_path(out_root, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return app_events.sparkSession.read.parquet(path)
