"""Reports that promise an order return their rows in it."""

import pytest

from runledger import jobs


def keyed(rows, key):
    return [key(r) for r in rows]


def nulls_first(v):
    return (v is not None, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_orders(spark, data_root, folder):
    d = f"{data_root}/{folder}"

    rows = jobs.daily_breakdown(spark, d, "2025-03-03", "2025-06-29").collect()
    k = keyed(rows, lambda r: (-r.date.toordinal(), nulls_first(r.ticket_type)))
    assert k == sorted(k)

    rows = jobs.evaluation_summary(spark, d).collect()
    k = keyed(rows, lambda r: (-r.date.toordinal(), r.ticket_type, r.quality))
    assert k == sorted(k)

    for name, col in (("quality_distribution", "quality"), ("ticket_type_distribution", "ticket_type")):
        rows = getattr(jobs, name)(spark, d).collect()
        k = keyed(rows, lambda r: (-r.eval_count, r[col]))
        assert k == sorted(k)

    rows = jobs.list_experiments(spark, d).collect()
    k = keyed(rows, lambda r: (-r.date.toordinal(), nulls_first(r.experiment_type)))
    assert k == sorted(k)

    rows = jobs.experiment_type_distribution(spark, d).collect()
    k = keyed(rows, lambda r: (-r.row_count, r.experiment_type))
    assert k == sorted(k)

    rows = jobs.ticket_type_options(spark, d).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0].option == "All"
    opts = [r.option for r in rows[1:]]
    assert opts == sorted(opts, key=lambda s: s.encode("utf-8"))

    rows = jobs.recent_dates(spark, d).collect()
    assert len(rows) <= 10 and [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.date for r in rows] == sorted((r.date for r in rows), reverse=True)
