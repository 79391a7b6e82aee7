"""Test the jobs that parse free-text fields. All texts are synthetic."""

from datetime import date, datetime, timedelta

from fitsync.plans.visits.dates import judgement_date_recovery
from fitsync.plans.visits.prescriptions import prescription_themes, assign_themes
from tests.support import write_tables


def recover_dates(spark, folder, visits) -> dict:
    rows = [
        {"id": id_, "start_date": start_date, "result_file_date": text}
        for id_, (start_date, text) in enumerate(visits)
    ]
    results = judgement_date_recovery(
        spark, write_tables(folder, examinations=rows)
    ).collect()
    return {
        visits[row.examination_id]: (row.form, row.recovered_date) for row in results
    }


def test_common_date_formats_round_trip_for_every_day_of_year(spark, tmp_path):
    formats = [
        "%d/%m/%Y",
        "%d.%m.%y",
        " %Y-%m-%d ",
        "%Y/%m/%d 9:30",
        "%d %B %Y",
        "%Y%m%d",
        "%d%m%Y",
    ]
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    expected = {
        (day - timedelta(3), day.strftime(fmt)): day.date()
        for day in days
        for fmt in formats
    }
    recovered = recover_dates(spark, tmp_path, list(expected))
    assert {visit: result[1] for visit, result in recovered.items()} == expected


def test_month_first_is_a_fallback_and_implausible_dates_are_null(spark, tmp_path):
    cases = {
        "03/04/2025": ("day_first", date(2025, 4, 3)),
        "firmato il 7 Giugno 2025.": ("day_first", date(2025, 6, 7)),
        "prot. 12/99/7 del 05/06/2025": ("day_first", date(2025, 6, 5)),
        "06/13/2025": ("month_first", date(2025, 6, 13)),
        "2025-13-06": ("implausible", None),
        "31/02/2025": ("implausible", None),
        "2025-13-28": ("implausible", None),
        "03/04/2052": ("implausible", None),
        "5 volte 2025": ("implausible", None),
        "da firmare": ("no_date", None),
    }
    skipped_texts = ["2025-06-02", "2025-06-02T10:00:00Z", "0000-00-00", "", None]
    start_date = datetime(2025, 6, 1)
    recovered = recover_dates(
        spark, tmp_path, [(start_date, text) for text in [*cases, *skipped_texts]]
    )
    assert {text: result for (_, text), result in recovered.items()} == cases


def test_groups_clauses_that_differ_in_numbers_spelling_or_wording(spark, tmp_path):
    texts = {
        1: [
            "Non sollevare più di 10 kg",
            "Non sollevare più di 12,5 kg; Usare guanti protettivi",
            "NON SOLLEVARE PIU DI 5 KG. Non sollevare più di 7 kg",
            "non sollevare mai più di 3 kg",
            "Pausa di 5 minuti, ogni ora\r\nChiamare il caporeparto",
            *[None, "", "\t\xa0", "-"],
        ],
        2: [
            "Usare guanti protettivi, Pausa di 9 minuti, ogni ora",
            "usare il guanto protettivo",
            "Pausa di 1 minuti, ogni ora. " * 400 + "Usare guanti protettivi",
        ],
    }
    visits = [
        (employment_id, text)
        for employment_id in texts
        for text in texts[employment_id]
    ]
    location = write_tables(
        tmp_path,
        offices=[{"id": id_, "company_id": id_} for id_ in texts],
        assumptions=[{"id": id_, "office_id": id_} for id_ in texts],
        examinations=[
            {"id": id_, "assumption_id": employment_id, "prescription_to_company": text}
            for id_, (employment_id, text) in enumerate(visits)
        ],
    )
    assert sorted(map(tuple, prescription_themes(spark, location).collect())) == [
        (1, "Non sollevare più di # kg", 5, 4, 1),
        (1, "Pausa di # minuti, ogni ora", 1, 1, 1),
        (1, "Usare guanti protettivi", 1, 1, 1),
        (1, "other", 1, 1, 1),
        (2, "Pausa di # minuti, ogni ora", 401, 2, 1),
        (2, "Usare guanti protettivi", 3, 3, 1),
    ]


def test_rare_recurring_restriction_keeps_its_theme_under_extreme_skew(spark):
    counts = [
        ("Usare guanti", 10**9),
        ("Evitare scale", 2),
        ("evitare le scale", 1),
        ("Altro", 1),
    ]
    themes_df = assign_themes(
        spark.createDataFrame(counts, "wording string, count long"), 0.005, 0.6
    )
    assert dict(themes_df.collect()) == {
        "Usare guanti": "Usare guanti",
        "Evitare scale": "Evitare scale",
        "evitare le scale": "Evitare scale",
    }


def test_a_few_themes_cover_sample_prescriptions(spark, samples, empty):
    themes_df = (
        prescription_themes(spark, str(samples / "sf0.01"))
        .groupBy("theme")
        .sum("clauses")
    )
    clause_counts = dict(themes_df.collect())
    assert 5 <= len(clause_counts) <= 15
    assert clause_counts.get("other", 0) < 0.01 * sum(clause_counts.values())
    assert prescription_themes(spark, empty).isEmpty()
