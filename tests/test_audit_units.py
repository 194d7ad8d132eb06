"""Per-file checks on hand-built rows."""

from lcalens.plans.audit import quarantine_of, repeated_rows_of
from lcalens.schema import EXTRA_RAW_FIELDS, RAW_SCHEMA, TARGET_FIELDS


def raw_rows(spark, rows):
    fields = TARGET_FIELDS + EXTRA_RAW_FIELDS
    data = []
    for i, (tag, values) in enumerate(rows):
        rec = {f: None for f in fields}
        rec.update(values)
        data.append((i + 1, tag, *[rec[f] for f in fields]))
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_repeated_rows_need_equal_text_in_every_field(spark):
    df = raw_rows(spark, [
        ("F1", {"case_number": "A", "job_title": "x"}),
        ("F1", {"case_number": "A", "job_title": "x"}),
        ("F1", {"case_number": "A", "job_title": "x"}),
        # The same values in other fields: a different row, even if the row hashes collide.
        ("F1", {"case_number": "A", "job_title": None, "soc_title": "x"}),
        ("F1", {"case_number": "A", "job_title": None, "soc_title": None, "visa_class": "x"}),
        ("F2", {"case_number": "A", "job_title": "x"}),
        ("F2", {"case_number": None}),
        ("F2", {"case_number": None}),
    ])
    got = {r.source_tag: r.repeated_rows for r in repeated_rows_of(df).collect()}
    assert got == {"F1": 2, "F2": 1}


def test_quarantine_keeps_raw_text_and_skips_null_tokens(spark):
    # Made-up malformed cells for the test.
    df = raw_rows(spark, [
        ("F1", {"case_number": "A", "received_date": "2023-02-30", "decision_date": "N/A",
                "wage_rate_of_pay_from": "$1,200", "prevailing_wage": " 85000 ", "begin_date": "  "}),
    ])
    got = sorted((r.field, r.raw_value) for r in quarantine_of(df).collect())
    assert got == [("begin_date", "  "), ("received_date", "2023-02-30"), ("wage_rate_of_pay_from", "$1,200")]
