"""Tests that approximate aggregations stay within their error bounds."""

import random
from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from subferry.reports.billing import QUANTILES, approx_bill_quantiles
from subferry.reports.profiling import (
    CONTACT_FIELDS,
    approx_distinct_contacts,
    frequent_contact_values,
)
from subferry.specs import expand_template
from tests.support import (
    client,
    day,
    print_log_row,
    run_duckdb_query,
    collect_row_counts,
    write_source,
)


@pytest.fixture(scope="module")
def large_source(tmp_path_factory):
    """Write a source whose cardinality is too high for any of the sketches to be exact."""
    rng = random.Random(2)
    clients = [
        client(
            i,
            str(rng.randrange(30_000)),
            server_location=rng.choice([None, "", "EAST", "EAST", str(i % 100)]),
            email=rng.choice(
                [None, *[f"{i}@b.example"] * 2, str(int(rng.paretovariate(0.5)))]
            ),
            contact_number=rng.choice([None, ""]),
        )
        for i in range(60_000)
    ]
    amounts = (str(round(rng.lognormvariate(7, 2) - 100, 2)) for _ in range(30_000))
    print_logs = [
        print_log_row(i, None, "BILL", day(i % 40), amount)
        for i, amount in enumerate(amounts)
    ]
    print_logs += print_logs[:1] * 9000
    return write_source(
        tmp_path_factory.mktemp("large"), legacy_client=clients, legacy_print=print_logs
    )


@pytest.fixture(params=["large_source", "odd_source", "sample_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_error_bounds(spark, source):
    _, rows = run_duckdb_query(
        source,
        """SELECT if(grouping(server_location) = 1, 'total', 'server'), server_location, count(*),
            count(DISTINCT account_number), count(DISTINCT email), count(DISTINCT contact_number)
        FROM legacy_client GROUP BY ROLLUP (server_location)""",
    )
    exact = {row[:3]: row[3:] for row in rows}
    estimated = {
        row[:3]: row[3:]
        for row in collect_row_counts(approx_distinct_contacts(spark, source))
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(
            abs(estimate - count) <= 0.05 * count
            for estimate, count in zip(estimated[key], counts)
        )


def test_frequent_values_within_error_bounds(spark, source):
    reported = collect_row_counts(frequent_contact_values(spark, source))
    for field in CONTACT_FIELDS:
        counts = Counter(
            dict(
                run_duckdb_query(
                    source,
                    f"SELECT {field}, count({field}) FROM legacy_client GROUP BY ALL",
                )[1]
            )
        )
        total = counts.total()
        estimates = {
            value: estimate
            for name, value, estimate, row_count in reported
            if (name, row_count) == (field, total)
        }
        assert {
            value for value, count in counts.items() if count and count >= total / 1000
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert counts[value] >= total / 2000 >= abs(estimate - counts[value])


def test_approx_quantiles_within_error_bounds(spark, source):
    amounts = defaultdict(list)
    query = "SELECT date_trunc('month', printed_at)::DATE, doc_type, amount_cents FROM ({{documents}}) ORDER BY 3"
    for month, doc_type, cents in run_duckdb_query(source, expand_template(query))[1]:
        if month:
            amounts[month, doc_type].append(cents)
    result = {
        row[:2]: row[2:]
        for row in collect_row_counts(approx_bill_quantiles(spark, source))
    }
    assert result.keys() == amounts.keys()
    for group, (document_count, *estimates) in result.items():
        assert document_count == len(amounts[group])
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, QUANTILES.values()):
            min_rank = floor((quantile - 0.005) * document_count)
            max_rank = ceil((quantile + 0.005) * document_count)
            assert estimate in amounts[group][max(min_rank - 1, 0) : max_rank]
