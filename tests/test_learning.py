"""Evaluate the models against held-out data and simple baselines, and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    create_df,
    sale,
    create_store,
    tuples,
)
from tillwright import Store
from tillwright.plans.learning import (
    baskets,
    categories,
    customers,
    forecast,
    queries,
    recommendations,
)
from tillwright.schema import PRODUCT, SALE

KNOWN_CUSTOMER_SALES = (
    "venta JOIN cliente ON documento = cliente_fk AND documento <> '0000000000'"
)


def load_store_before(spark, folder, cutoff_date):
    store = Store.open(spark, folder)
    return {
        **store,
        "venta": store["venta"].where(F.col("fecha").cast("date") < F.lit(cutoff_date)),
    }


@pytest.mark.parametrize("needed", [2, 4])
def test_itemset_counts_are_exact_for_baskets_spanning_multiple_tiles(
    either_session, monkeypatch, needed
):
    monkeypatch.setattr(baskets, "TILE_SIZE", 2)
    visits = ["abcde", "abcdef", "bcdef", "ab", "ab", "abc", "cd", "cd", "ef", "a", "e"]
    rows = [
        sale(
            0,
            cliente_fk="c",
            vendedor_fk="v",
            fecha=datetime(2024, 1, 1 + day),
            producto_fk=product,
        )
        for day, products in enumerate(visits)
        for product in products + products[0]
    ]
    counts = Counter(
        itemset
        for products in visits
        for size in range(2, 7)
        for itemset in combinations(products, size)
    )
    itemsets_df = baskets.find_frequent_itemsets(
        create_df(either_session, SALE.ddl, rows), min_visits=needed
    )
    assert_rows_equal(
        itemsets_df,
        [
            (itemset, len(itemset), count)
            for itemset, count in counts.items()
            if count >= needed
        ],
    )


def test_itemset_mining_handles_baskets_with_thousands_of_frequent_items(spark):
    def make_visit_sales(seller, products):
        visit_fields = {
            "cliente_fk": "c",
            "vendedor_fk": seller,
            "fecha": datetime(2024, 1, 1),
        }
        return [sale(0, producto_fk=product, **visit_fields) for product in products]

    codes = [f"p{i:04}" for i in range(3000)]
    rows = [
        row for seller in "abcd" for row in make_visit_sales(seller, codes)
    ] + make_visit_sales("e", codes[:2])
    rows += [row for code in codes for row in make_visit_sales(code, [code])]
    assert tuples(baskets.find_frequent_itemsets(create_df(spark, SALE.ddl, rows))) == [
        (("p0000", "p0001"), 2, 5)
    ]


def test_large_baskets_are_mined_exactly_without_partition_skew(spark):
    visit_fields = {"cliente_fk": "c", "fecha": datetime(2024, 1, 1)}
    visits = {
        seller: ["x", "y", *(f"{seller}{i}" for i in range(1998))] for seller in "abcde"
    }
    rows = [
        sale(0, vendedor_fk=seller, producto_fk=code, **visit_fields)
        for seller in visits
        for code in visits[seller]
    ]
    assert tuples(baskets.find_frequent_itemsets(create_df(spark, SALE.ddl, rows))) == [
        (("x", "y"), 2, 5)
    ]

    single_visit_df = spark.range(2000).selectExpr(
        "1 AS visit", "array('') AS prefix", "string(id) AS item"
    )
    partition_sizes = dict(
        tuples(
            baskets.generate_candidate_itemsets(single_visit_df)
            .groupBy(F.spark_partition_id())
            .count()
        )
    ).values()
    assert sum(partition_sizes) == 2000 * 1999 // 2 > 3 * max(partition_sizes)


def test_predicts_minority_category_sharing_vocabulary_with_majority(spark):
    words = "flor de sal marina fina gris pura seca del sur".split()
    majority_rows = [(f"a{i}", words[i % 10], "pantry") for i in range(20_000)]
    minority_rows = [(f"b{i}", " ".join(words), "gourmet") for i in range(30)]
    predictions_df = categories.predict_categories(
        create_df(spark, PRODUCT.ddl, majority_rows + minority_rows)
    )
    assert predictions_df.where("predicted != categoria").count() == 0


def test_category_model_beats_majority_class_baseline(spark, sample_store):
    predictions_pdf = (
        queries.product_category_model(spark, sample_store).toArrow().to_pandas()
    )
    labelled_pdf = predictions_pdf.dropna(subset="categoria")
    baseline_accuracy = labelled_pdf.categoria.value_counts(normalize=True).max()
    assert (
        labelled_pdf.predicted == labelled_pdf.categoria
    ).mean() > baseline_accuracy + 0.5
    assert predictions_pdf.confidence.between(0, 1).all()
    assert set(predictions_pdf.predicted) <= set(labelled_pdf.categoria)


def test_category_model_has_no_label_leakage(either_session):
    def predict(rows):
        products = [(str(code), name, label) for code, (name, label) in enumerate(rows)]
        predictions_df = categories.predict_categories(
            create_df(either_session, PRODUCT.ddl, products)
        )
        return {
            int(code): prediction for code, _, prediction, _ in tuples(predictions_df)
        }

    assert predict([("Rare", "own")]) == {0: None}
    rows = [
        ("Rare", "own"),
        ("CAFÉ fino", None),
        ("", None),
        *[("Café", "drinks")] * 6,
        *[("Pan", "bread")] * 20,
    ]
    assert [prediction for _, prediction in sorted(predict(rows).items())[:3]] == [
        "bread",
        "drinks",
        "bread",
    ]


def test_forecast_beats_trailing_four_week_mean(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    daily_units_pdf = run_duckdb_query(
        folder,
        """SELECT categoria, fecha::DATE AS day, coalesce(sum(cantidad), 0)::BIGINT AS units
        FROM venta JOIN producto ON codigo = producto_fk WHERE fecha >= '2024-11-03' GROUP BY ALL""",
    ).to_pandas()
    result_pdf = (
        queries.demand_forecast(spark, folder)
        .toArrow()
        .to_pandas()
        .merge(daily_units_pdf, how="left")
    )
    result_pdf["baseline"] = result_pdf.categoria.map(
        daily_units_pdf[daily_units_pdf.day < date(2024, 12, 1)]
        .groupby("categoria")
        .units.sum()
        / 28
    )
    daily_totals_pdf = result_pdf.groupby("day").sum(numeric_only=True)

    assert len(result_pdf) == 31 * daily_units_pdf.categoria.nunique()
    assert (result_pdf.actual == result_pdf.units.fillna(0)).all()
    assert ((result_pdf.forecast - result_pdf.actual) ** 2).sum() < (
        (result_pdf.baseline - result_pdf.actual) ** 2
    ).sum()
    assert (daily_totals_pdf.forecast - daily_totals_pdf.actual).abs().sum() < 0.9 * (
        daily_totals_pdf.baseline - daily_totals_pdf.actual
    ).abs().sum()


def test_forecast_has_no_future_data_leakage(spark, any_store):
    cutoff_date = date(2024, 12, 1)
    history_only_forecast_df = forecast.demand_forecast(
        load_store_before(spark, any_store, cutoff_date), cutoff_date
    ).drop("actual")
    assert_rows_equal(
        queries.demand_forecast(spark, any_store).drop("actual"),
        tuples(history_only_forecast_df),
    )
    assert all(
        0 <= units < float("inf") for *_, units in tuples(history_only_forecast_df)
    )


def test_return_model_meets_auc_and_calibration_thresholds(spark, sample_store):
    predictions_pdf = (
        queries.customer_return_model(spark, sample_store).toArrow().to_pandas()
    )
    positive_scores, negative_scores = (
        predictions_pdf.probability[predictions_pdf.returned == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.78
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.returned.mean(), abs=0.05
    )


def test_return_model_has_no_future_data_leakage(spark, any_store):
    cutoff_date = date(2024, 7, 1)
    predictions_df = queries.customer_return_model(spark, any_store)
    labels_sql = f"""SELECT documento, bool_or(fecha >= '2024-07-01' AND fecha < '2025-01-01') FROM {KNOWN_CUSTOMER_SALES}
        GROUP BY ALL HAVING min(fecha) < '2024-07-01'"""
    assert_rows_equal(
        predictions_df.drop("probability"),
        tuples(run_duckdb_query(any_store, labels_sql)),
    )
    history_only_predictions_df = customers.predict_return_probabilities(
        load_store_before(spark, any_store, cutoff_date), cutoff_date
    )
    assert_rows_equal(
        predictions_df.drop("returned"),
        tuples(history_only_predictions_df.drop("returned")),
    )


def test_models_handle_single_new_customer(spark, tmp_path):
    sale_time = datetime(2024, 6, 1)
    store = create_store(
        spark,
        tmp_path,
        cliente=[("c", "Ana", None, None)],
        venta=[sale(1, cliente_fk="c", fecha=sale_time)],
    )
    cutoff_date = sale_time.date() + timedelta(days=3)
    assert tuples(customers.predict_return_probabilities(store, cutoff_date)) == [
        ("c", False, 0.5)
    ]
    assert tuples(customers.customer_segments(store, cutoff_date)) == [
        ("c", 3, 1, 0, 0)
    ]


def test_segment_rfm_metrics_match_duckdb(spark, any_store):
    rfm_sql = f"""
        SELECT documento, DATE '2025-01-01' - max(fecha)::DATE, count(*),
            coalesce(sum(cantidad * precio_unitario::DECIMAL(20,2)), 0)
        FROM {KNOWN_CUSTOMER_SALES} WHERE fecha < '2025-01-01' GROUP BY ALL
    """
    assert_rows_equal(
        queries.customer_segments(spark, any_store).drop("segment"),
        tuples(run_duckdb_query(any_store, rfm_sql)),
    )


def test_segments_have_low_within_cluster_variance(spark, sample_store):
    segments_pdf = queries.customer_segments(spark, sample_store).toArrow().to_pandas()
    features = np.log1p(
        segments_pdf[["recency_days", "n_ventas", "monto_total"]]
        .to_numpy(float)
        .clip(0)
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments_pdf.segment
    ).mean() > 0.97
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() < 0.35 * (
        features**2
    ).sum()


def test_recommendations_match_brute_force_scoring(crowded, odd_store):
    brute_force_sql = f"""
        WITH bought AS (
            SELECT DISTINCT documento, codigo, categoria FROM {KNOWN_CUSTOMER_SALES} JOIN producto ON codigo = producto_fk
            WHERE fecha < '2022-07-01'
        ), scored AS (
            SELECT c.documento, p.codigo, round(p.buyers * (
                {recommendations.POPULARITY_WEIGHT} / (SELECT count(*) FROM bought)
                + (SELECT coalesce(avg((documento = c.documento)::INT), 0) FROM bought WHERE categoria = p.categoria)
            ), 9) AS score
            FROM (SELECT DISTINCT documento FROM bought) c,
                (SELECT codigo, categoria, count(*) AS buyers FROM bought GROUP BY ALL) p
        )
        SELECT documento, row_number() OVER (PARTITION BY documento ORDER BY score DESC) AS position, score
        FROM scored ANTI JOIN bought USING (documento, codigo) QUALIFY position <= 2
    """
    recommendations_df = recommendations.recommend_products(
        Store.open(crowded, odd_store), datetime(2022, 7, 1), size=2
    )
    expected = tuples(run_duckdb_query(odd_store, brute_force_sql))
    assert expected
    assert_rows_equal(recommendations_df.drop("codigo"), expected)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample_store
):
    sales_sql = f"SELECT documento, codigo, fecha < '2024-07-01' FROM {KNOWN_CUSTOMER_SALES} JOIN producto ON codigo = producto_fk"
    purchases = defaultdict(set)
    for customer, product, is_train in tuples(
        run_duckdb_query(sample_store, sales_sql)
    ):
        purchases[is_train].add((customer, product))
    buyer_counts = Counter(product for _, product in purchases[True])
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in purchases[True]}
        for product in [
            candidate
            for candidate in bestsellers
            if (customer, candidate) not in purchases[True]
        ][:10]
    }
    recommended = set(
        tuples(
            queries.product_recommendations(spark, sample_store).select(
                "documento", "codigo"
            )
        )
    )
    assert len(recommended) == len(baseline)
    assert not recommended & purchases[True]
    assert len(recommended & purchases[False]) > len(baseline & purchases[False])


@pytest.mark.parametrize(
    "query", [queries.product_category_model, queries.product_recommendations]
)
def test_models_return_no_rows_for_empty_store(spark, empty_store, query):
    assert_rows_equal(query(spark, empty_store), [])
