"""Tests that operators return the same rows after losing shuffle files, as on executor failure."""

import threading
from collections import Counter
from contextlib import contextmanager

import pytest

import corpus_pipeline
from fitsync.llm import queries
from fitsync.llm.batches import temp_column_name
from fitsync.llm.licenses import scan_licenses

JOBS_PER_LOSS = 2
EARLY_JOBS = 8


@contextmanager
def losing_shuffles(spark, group: str):
    """Unregister all shuffle outputs each time the job group starts JOBS_PER_LOSS more jobs.

    In a short query, every such loss may happen before an output is written or after it is read,
    so outputs are also unregistered whenever Spark is idle during the first EARLY_JOBS jobs.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()

    def drop_shuffle_outputs() -> None:
        n_jobs_at_last_loss = 0
        while not stop_event.wait(0.002):
            n_jobs = len(sc.statusTracker().getJobIdsForGroup(group))
            if n_jobs >= n_jobs_at_last_loss + JOBS_PER_LOSS:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                n_jobs_at_last_loss = n_jobs
            elif n_jobs <= EARLY_JOBS and not sc.statusTracker().getActiveJobsIds():
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def run_and_count_stages(
    spark, query, location: str, group: str
) -> tuple[Counter, int]:
    """Run the query and return its rows and the total number of stage attempts."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", group)
    try:
        rows = Counter(map(repr, query(spark, location).collect()))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(group)))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    return rows, sum(
        1 + stage.currentAttemptId for stage in stages if stage.numCompletedTasks
    )


def licenses_by_source(spark, location: str):
    docs = queries.read_documents(spark, location)
    return scan_licenses(
        docs.selectExpr("doc_id", "source || '/' || doc_id AS path", "text")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.source_mix,
        queries.similar_documents,
        queries.ngram_scores,
        queries.document_languages,
        queries.quality_scores,
        queries.rule_verdicts,
        queries.document_tokens,
        queries.fingerprint_classes,
        queries.embedding_codes,
        queries.top_phrases,
        licenses_by_source,
        corpus_pipeline.run,
    ],
)
def test_lost_shuffle_files_are_recomputed_with_identical_results(
    spark, samples, query
):
    location = str(samples / "sf0.001")
    group = temp_column_name()
    expected, baseline_attempts = run_and_count_stages(
        spark, query, location, temp_column_name()
    )
    with losing_shuffles(spark, group):
        actual, attempts = run_and_count_stages(spark, query, location, group)
    assert attempts > baseline_attempts
    assert actual == expected
