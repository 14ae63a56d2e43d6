"""Tests for sketch accuracy against exact counts, model quality on held-out sales, and address matching."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from deedworks.learning.price_index import fit_repeat_sales_index
from deedworks.learning.queries import unit_type_model
from deedworks.learning.segments import cluster_communes
from deedworks.learning.unit_types import (
    ACCURACY_TABLE,
    predict_types,
    write_predictions,
)
from deedworks.learning.valuation import train_and_score_latest_year
from deedworks.market.dwellings import (
    get_dwelling_sales,
    read_dwellings,
    build_resale_pairs,
)
from deedworks.market.price_levels import compute_price_quantiles
from deedworks.market.tracing import SCORES_TABLE, publish_dwelling_matches
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.operators.staging import stage
from deedworks.quality.addresses import aggregate_sales_by_place
from deedworks.quality.queries import approx_busiest_parcels, approx_distinct_assets
from deedworks.quality.sizing import find_frequent_parcels
from deedworks.sources.store import TableStore
from tests.builders import make_line, collect_sorted_rows, staged, unit_fields
from tests.comparison import run_reference_sql


@pytest.fixture(scope="module")
def dwellings(spark, larger_dir):
    return stage(read_dwellings(spark, larger_dir, with_land=True), "dwellings")


@pytest.fixture(scope="module")
def placed_lines(larger_dir):
    return (
        run_reference_sql("described_lines", larger_dir)
        .to_pandas()
        .dropna(subset="coddep")
    )


def _to_pandas(df):
    return df.toArrow().to_pandas()


def test_quantiles_are_within_rank_error_tolerance(dwellings):
    sales = _to_pandas(dwellings)
    markets = pd.concat([sales, sales.assign(coddep="ALL")]).groupby(
        ["coddep", "kind", "anneemut"]
    )
    actual = compute_price_quantiles(dwellings).collect()
    assert len(actual) == markets.ngroups
    for row in actual:
        values = np.sort(markets.get_group(row[:3]).price_m2)
        assert row.n_sales == len(values)
        for probability, quantile in zip(
            [0.1, 0.25, 0.5, 0.75, 0.9], row[4:], strict=True
        ):
            ranks = np.flatnonzero(values == quantile) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.01 * len(values) + 1
            )


def test_distinct_counts_are_within_five_percent(spark, larger_dir, placed_lines):
    lines = pd.concat([placed_lines, placed_lines.assign(coddep="ALL")])
    groups = pd.concat([lines, lines.assign(anneemut=0)]).groupby(
        ["coddep", "anneemut"]
    )
    exact = groups[["idpar", "idloc_reel", "address_key"]].nunique()
    actual = _to_pandas(
        approx_distinct_assets(spark, larger_dir).fillna(0)
    ).sort_values(["coddep", "anneemut"])
    assert list(actual.n_lines) == list(groups.size())
    errors = np.abs(
        actual[["n_parcels", "n_units", "n_addresses"]].to_numpy() - exact.to_numpy()
    )
    assert (errors <= np.maximum(0.05 * exact.to_numpy(), 3)).all()


def test_frequent_parcels_and_counts_are_within_error_bounds(
    spark, larger_dir, placed_lines
):
    exact = placed_lines.idpar.value_counts()
    total = len(placed_lines)
    actual = _to_pandas(approx_busiest_parcels(spark, larger_dir)).set_index("idpar")
    required = exact[exact > 0.002 * total]
    allowed = exact[exact >= 0.001 * total]
    assert set() < set(required.index) <= set(actual.index) <= set(allowed.index)
    assert ((actual.n_lines - exact[actual.index]).abs() <= 0.001 * total).all()
    assert set(actual.total_lines) == {total}


def test_frequent_parcels_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    parcel_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 450 = 1 THEN 1 WHEN id % 1200 = 2 THEN 2 ELSE id END"
    lines = spark.range(180_000, numPartitions=6).selectExpr(
        "'22' AS code_departement",
        "'1' AS code_commune",
        "'A' AS section",
        f"string({parcel_expr} div 10000) AS prefixe_de_section",
        f"string({parcel_expr} % 10000) AS no_plan",
    )
    actual = dict(collect_sorted_rows(find_frequent_parcels(lines), "idpar", "n_lines"))
    assert actual == pytest.approx(
        {"220010000A0000": 60_000, "220010000A0001": 400}, abs=180
    )


def test_repeat_sales_index_matches_least_squares_over_all_pairs(dwellings):
    pairs = _to_pandas(
        build_resale_pairs(dwellings).selectExpr(
            "*", "year(previous_date) AS a", "year(datemut) AS b"
        )
    )
    pairs = pairs[
        pairs.same_area & (pairs.a != pairs.b) & pairs.price_ratio.between(0.25, 4)
    ]
    expected = []
    for department, group in pairs.groupby("coddep"):
        years = {group.a.min()}
        for a, b in list(zip(group.a, group.b)) * len(group):
            years |= {a, b} if years & {a, b} else set()
        design_matrix = np.array(
            [
                (group.b == year).astype(int) - (group.a == year)
                for year in sorted(years)
            ]
        ).T
        log_levels = [
            0,
            *np.linalg.pinv(design_matrix[:, 1:]) @ np.log(group.price_ratio),
        ]
        for year, log_level, n_pairs in zip(
            sorted(years), log_levels, np.abs(design_matrix).sum(axis=0)
        ):
            expected.append(
                (department, year, pytest.approx(100 * np.exp(log_level)), n_pairs)
            )
    assert (
        collect_sorted_rows(fit_repeat_sales_index(build_resale_pairs(dwellings)))
        == expected
    )


def test_valuation_beats_baseline_without_target_leakage(dwellings, tmp_path):
    scored = _to_pandas(
        train_and_score_latest_year(dwellings, str(tmp_path / "first"))
    ).sort_values("idmutinvar")
    price = scored.price.astype(float)
    errors = {
        name: np.median(np.abs(np.log(scored[name] / price)))
        for name in ("baseline", "estimate")
    }
    assert errors["estimate"] <= 0.75 * errors["baseline"]
    reported = pd.read_parquet(tmp_path / "first" / "errors")
    assert dict(zip(reported.method, reported.error)) == pytest.approx(errors)

    is_test = f"anneemut = {scored.anneemut.max()}"
    masked_df = dwellings.repartition(3).selectExpr(
        "* EXCEPT (price, price_m2)",
        f"if({is_test}, 1, price) AS price",
        f"if({is_test}, 1, price_m2) AS price_m2",
    )
    rescored_df = train_and_score_latest_year(masked_df, str(tmp_path / "second"))
    assert collect_sorted_rows(rescored_df, "idmutinvar", "estimate") == list(
        zip(scored.idmutinvar, scored.estimate)
    )


def test_unit_type_model_beats_majority_baseline_on_held_out_year(spark, larger_dir):
    units = _to_pandas(unit_type_model(spark, larger_dir))
    test_set = units[units.role == "test"]
    baseline_errors = len(test_set) - test_set.codtyploc.value_counts().max()
    assert (test_set.predicted != test_set.codtyploc).sum() <= baseline_errors / 2
    assert units.predicted.between(1, 4).all()
    assert not units[units.role == "fill"].codtyploc.between(1, 4).any()


def test_accuracy_is_published_per_unit_type(spark, tmp_path):
    rows = [("test", 1, 1), ("test", 1, 2), ("test", 2, 2), ("fill", None, 1)]
    write_predictions(
        TableStore(spark, str(tmp_path)),
        spark.createDataFrame(rows, ["role", "codtyploc", "predicted"]),
    )
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read(ACCURACY_TABLE)
    ) == [(1, 2, 0.5), (2, 1, 1)]


def test_dwelling_match_precision_and_recall_against_registry_ids(
    spark, larger_dir, tmp_path
):
    model = SalesModel.from_folder(spark, larger_dir, Detail.UNITS | Detail.LOTS)
    units = _to_pandas(
        publish_dwelling_matches(TableStore(spark, str(tmp_path)), model)
    ).dropna(subset="idloc_reel")
    pairs = units.merge(units, on=["idpar", "codtyploc"]).query(
        "idmutinvar_x < idmutinvar_y"
    )
    y_true = pairs.idloc_reel_x == pairs.idloc_reel_y
    y_pred = pairs.dwelling_x == pairs.dwelling_y
    scores = TableStore(spark, str(tmp_path)).read(SCORES_TABLE).first()
    assert (scores.recall, scores.precision) == pytest.approx(
        (y_pred[y_true].mean(), y_true[y_pred].mean())
    )
    assert scores.n_true >= 500 and scores.recall >= 0.8 and scores.precision >= 0.9


@pytest.mark.parametrize("n_training", [0, 1, 2])
def test_models_handle_empty_or_tiny_training_sets(spark, tmp_path, n_training):
    training_lines = [
        make_line(
            **unit_fields(1),
            date_mutation=date(2001, 1, day),
            valeur_fonciere=str(1000**day),
        )
        for day in range(1, n_training + 1)
    ]
    model = SalesModel(
        staged(
            spark, [*training_lines, make_line(**unit_fields(2), code_departement="29")]
        )
    )
    (scored_row,) = train_and_score_latest_year(
        get_dwelling_sales(model, with_land=True), str(tmp_path)
    ).collect()
    assert scored_row.baseline is None
    assert (
        0 < scored_row.estimate < np.inf if n_training else scored_row.estimate is None
    )
    assert collect_sorted_rows(predict_types(model), "role", "predicted") == [
        ("test", 1 if n_training else None)
    ]


def test_commune_clusters_are_compact_and_deterministic(dwellings):
    communes = _to_pandas(cluster_communes(dwellings)).sort_values("codinsee")
    features = np.c_[
        np.log(communes[["n_sales", "median_price_m2"]]), communes.flat_share
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[communes.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) + 1 == communes.segment).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(features)), communes.segment - 1].sum()
        <= 0.6 * (features**2).sum()
    )
    reclustered_df = cluster_communes(dwellings.repartition(7))
    assert collect_sorted_rows(reclustered_df, "codinsee", "segment") == list(
        zip(communes.codinsee, communes.segment)
    )


def test_two_distinct_markets_give_two_segments(spark):
    sales = spark.range(30).selectExpr(
        "string(id % 3) AS codinsee", "'flat' AS kind", "1D + sign(id % 3) AS price_m2"
    )
    assert collect_sorted_rows(cluster_communes(sales), "codinsee", "segment") == [
        ("0", 1),
        ("1", 2),
        ("2", 2),
    ]


def test_address_variants_are_merged_and_distinct_addresses_are_not(spark):
    base_address = {
        "no_voie": 4,
        "code_voie": "0012",
        "type_de_voie": "RUE",
        "voie": "DU GRAND PRÉ",
    }
    matching_variants = [
        {},
        {},
        {"voie": "Du  grand pré"},
        {"voie": "DU GRAND PRÉS", "type_de_voie": None},
        {"voie": 'DU GRAND PRÉ "LE HAUT"', "code_voie": "12"},
        {"code_voie": None},
    ]
    non_matching_variants = [
        {"no_voie": 5},
        {"b_t_q": "B"},
        {"voie": "DES LILAS"},
        {"code_commune": "8", "commune": "ELSEWHERE"},
        {"voie": None, "code_voie": None},
        {"voie": None, "code_voie": None, "type_de_voie": None},
    ]
    variants = enumerate([*matching_variants, *non_matching_variants], 1)
    lines = [
        make_line(**base_address | variant, date_mutation=date(2020, 1, day))
        for day, variant in variants
    ]
    places = aggregate_sales_by_place(
        SalesModel(staged(spark, lines), detail=Detail.ADDRESSES)
    )
    merged_df = places.where("n_variants > 1")
    assert (
        collect_sorted_rows(merged_df, "place_id", "street", "n_sales", "last_date")
        == [("4$$0012$RUE$DU GRAND PRÉ$$", "DU GRAND PRE", 6, date(2020, 1, 6))] * 5
    )
    assert places.where("place_id = idadrinvar").count() == 1 + len(
        non_matching_variants
    )
