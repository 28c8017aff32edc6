"""Tests for connected components against a pure Python graph traversal, and for sketches against exact results."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from asknown.crosscheck import statement
from asknown.insights import jobs
from asknown.operators.components import group_by_shared_links
from asknown.sources.schemas import BIGINT, schema_of
from asknown.sources.tables import from_records
from tests.support import assert_same_records, run_duckdb_query, collect_records

with_large_sample = pytest.mark.parametrize(
    "any_data_dir", ["large_sample_dir", "unruly_dir", "empty_dir"], indirect=True
)


def read_purchase_headers(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/purchase_cdc.parquet").to_pylist()


def find_expected_groups(
    rows: list[dict], member_col: str, link_col: str, names: tuple[str, str, str]
) -> list[dict]:
    """Return each member with its connected component's minimum member, size and link count, keyed by `names`."""
    links_by_member = defaultdict(set)
    members_by_link = defaultdict(set)
    for row in rows:
        if row[member_col] is not None:
            links_by_member[row[member_col]] |= {row[link_col]} - {None}
            members_by_link[row[link_col]].add(row[member_col])

    group_by_member = {}
    for start in links_by_member:
        if start not in group_by_member:
            members, links, stack = {start}, set(), [start]
            while stack:
                for link in links_by_member[stack.pop()] - links:
                    links.add(link)
                    stack += members_by_link[link] - members
                    members |= members_by_link[link]
            group_by_member |= dict.fromkeys(
                members, dict(zip(names, (min(members), len(members), len(links))))
            )
    return [{member_col: member, **group} for member, group in group_by_member.items()]


def test_buyer_clusters(spark, any_data_dir):
    names = ("cluster_id", "cluster_buyers", "links")
    groups = find_expected_groups(
        read_purchase_headers(any_data_dir), "buyer_id", "purchase_id", names
    )
    expected = [group for group in groups if group["cluster_buyers"] > 1]
    assert_same_records(jobs.buyer_identity_clusters(spark, any_data_dir), expected)


def test_replay_groups(spark, any_data_dir):
    names = ("group_id", "group_purchases", "group_items")
    groups = find_expected_groups(
        read_purchase_headers(any_data_dir), "purchase_id", "prod_item_id", names
    )
    assert_same_records(jobs.shared_item_replay_groups(spark, any_data_dir), groups)


@pytest.mark.parametrize("salted", [False, True])
def test_long_chain_and_star_each_form_one_component(spark, request, salted):
    if salted:
        request.getfixturevalue("as_if_huge")
    chain = [-(2**63), *random.Random(0).sample(range(-500, 500), 300), 2**63 - 1]
    edges = [
        (member, link) for link, pair in enumerate(pairwise(chain)) for member in pair
    ]
    edges += [(member, -1) for member in range(1_000, 1_100)] + [
        (2_000, None),
        (2_001, None),
        (None, -1),
        (None, 0),
    ]
    rows = [{"member": member, "tie": link} for member, link in edges]
    groups = group_by_shared_links(
        from_records(spark, rows, schema_of(member=BIGINT, tie=BIGINT)), "member", "tie"
    )
    assert_same_records(
        groups,
        find_expected_groups(rows, "member", "tie", ("group_id", "members", "links")),
    )


@with_large_sample
def test_distinct_buyer_estimates_are_within_five_percent(spark, any_data_dir):
    buyers = defaultdict(lambda: defaultdict(list))
    for row in read_purchase_headers(any_data_dir):
        if row["producer_id"] is not None and row["buyer_id"] is not None:
            buyers[row["producer_id"]][row["transaction_date"].replace(day=1)].append(
                row["buyer_id"]
            )

    estimates = jobs.approx_distinct_buyers(spark, any_data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (p, month) for p in buyers for month in buyers[p]
    )
    for producer, month, event_count, monthly, cumulative in estimates:
        months = buyers[producer]
        assert event_count == len(months[month])
        assert monthly == pytest.approx(len(set(months[month])), rel=0.05, abs=2)
        assert cumulative == pytest.approx(
            len({b for m in months if m <= month for b in months[m]}), rel=0.05, abs=2
        )


@with_large_sample
def test_ticket_quantile_rank_error_is_within_half_a_percent(spark, any_data_dir):
    query = f"""SELECT date_trunc('month', gmv_date)::DATE AS month, subsidiary, list(gmv_amount::DOUBLE) AS amounts
                FROM ({statement("current_rows")})
                WHERE is_gmv_eligible AND gmv_date IS NOT NULL AND gmv_amount IS NOT NULL GROUP BY ALL"""
    exact_rows = run_duckdb_query(query, any_data_dir).to_pylist()
    groups = {
        (group["month"], group["subsidiary"]): sorted(group["amounts"])
        for group in exact_rows
    }
    estimates = collect_records(jobs.approx_ticket_quantiles(spark, any_data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = groups[row["gmv_month"], row["subsidiary"]]
        n = len(amounts)
        assert row["purchases"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert amounts[min_rank - 1] <= row[name] <= amounts[max_rank - 1]


@with_large_sample
def test_detects_heavy_hitters_and_excludes_infrequent_keys(spark, any_data_dir):
    rows = read_purchase_headers(any_data_dir)
    columns = ("purchase_id", "prod_item_id", "buyer_id", "producer_id")
    counts = Counter(
        (column, row[column])
        for row in rows
        for column in columns
        if row[column] is not None
    )
    estimates = {
        (column, key): count
        for column, key, count in jobs.approx_heavy_keys(spark, any_data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.004 * len(rows)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.002 * len(rows)
        assert abs(estimate - counts[key]) <= math.ceil(0.001 * len(rows))
