"""Test the records delivered while draining a backlog against a simple queue simulation."""

from collections import Counter

from fitsync.plans.rehearsals.stand_in import stand_in_receiver
from fitsync.plans.rehearsals.takeover import backlog_drain
from fitsync.sql_checks import expand_includes
from fitsync.sync.store import SyncStore
from tests.support import assert_same_rows, collect_sorted_column, run_sql, write_tables
from tests.syncing import RecordingReceiver, accept_all, person


def simulate_runs(rows: list[dict], cap: int) -> dict:
    cleared_in_run, send_counts = {}, Counter()
    for company_id in {row["company_id"] for row in rows}:
        queue = [row for row in rows if row["company_id"] == company_id]
        queue.sort(key=lambda row: (row["last_name"], row["row_id"]))
        for run_no in range(1, len(rows)):
            send_counts.update(row["row_id"] for row in queue[:cap])
            accepted = {
                row["fiscal_code"]
                for row in queue[:cap]
                if row["fiscal_code"][-1] == "1"
            }
            if not accepted:
                break
            cleared_in_run |= {
                row["row_id"]: run_no for row in queue if row["fiscal_code"] in accepted
            }
            queue = [row for row in queue if row["fiscal_code"] not in accepted]

    def get_state(row_id):
        return (
            "cleared"
            if row_id in cleared_in_run
            else "failing" if send_counts[row_id] else "blocked"
        )

    return {
        id_: (get_state(id_), cleared_in_run.get(id_), send_counts[id_])
        for id_ in range(len(rows))
    }


def test_reported_send_counts_match_received_records(spark, tmp_path):
    queues = {1: "a3 b1 c1 c1 c1 d7 e1 f1", 2: "g3 h7 i1", 3: "j1 j1 j1", 4: "k3"}
    rows = [
        person(code, company_id)
        for company_id, codes in queues.items()
        for code in codes.split()
    ]
    rows = [row | {"row_id": row_id} for row_id, row in enumerate(reversed(rows))]
    location = write_tables(tmp_path / "in", stored_rows=rows)
    output_path = str(tmp_path / "out")
    receiver = RecordingReceiver(tmp_path, stand_in_receiver)
    outcomes = backlog_drain(
        spark, location, output_path, cap=2, receiver=receiver
    ).collect()

    assert {row.row_id: tuple(row)[2:] for row in outcomes} == simulate_runs(
        rows, cap=2
    )
    assert {row.state for row in outcomes} == {"cleared", "failing", "blocked"}
    reported_codes = [
        rows[row.row_id]["fiscal_code"]
        for row in outcomes
        for _ in range(row.times_sent)
    ]
    assert sorted(receiver.codes) == sorted(reported_codes)
    assert collect_sorted_column(
        SyncStore(spark, output_path).snapshots(), "fiscal_code"
    ) == ["b1", "c1", "j1"]


def test_adds_only_cleared_rows_to_final_snapshot(spark, awkward, tmp_path):
    backlog_drain(spark, awkward, str(tmp_path / "final"))
    # As in any run, snapshot rows without a hash are dropped only for companies that send records.
    expected_sql = """
        SELECT company_id, _hash FROM ({{newest_snapshots}})
        WHERE _hash <> '' OR company_id NOT IN (SELECT company_id FROM ({{pending_changes}}))
        UNION ALL
        SELECT DISTINCT company_id, _hash FROM ({{pending_changes}})
        WHERE row_id IN (SELECT row_id FROM ({{backlog_drain}}) WHERE state = 'cleared')
    """
    snapshot_df = (
        SyncStore(spark, str(tmp_path / "final"))
        .snapshots()
        .select("company_id", "_hash")
    )
    assert_same_rows(
        snapshot_df.toArrow(), run_sql(awkward, expand_includes(expected_sql))
    )


def test_accept_all_receiver_clears_backlog(spark, awkward):
    outcomes_df = backlog_drain(spark, awkward, receiver=accept_all)
    # Responses are matched by tax code, so no receiver can acknowledge a row without one.
    expected_sql = """
        SELECT row_id, CASE WHEN fiscal_code <> '' THEN 'cleared' ELSE 'failing' END AS state
        FROM ({{pending_changes}})
    """
    assert_same_rows(
        outcomes_df.select("row_id", "state").toArrow(),
        run_sql(awkward, expand_includes(expected_sql)),
    )
