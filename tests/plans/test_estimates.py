"""Check sketches against their error bounds and models against simple baselines on held-out places."""

from collections import Counter, defaultdict
from math import dist
from statistics import mean, median

from placevault.plans import imputation, profiling
from tests.support.rows import assert_rows_equal, frozen, pick, collect_dicts
from tests.support.tables import get_data_dir

# Scores on fewer held-out rows than this are mostly noise.
MIN_ROWS_TO_SCORE = 200


def split_train_test(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    train, test = (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )
    assert len(test) >= MIN_ROWS_TO_SCORE
    return train, test


def assign_split(place_id: int, target: object) -> str:
    return "unknown" if target is None else "train" if place_id % 5 else "test"


def position(row: dict) -> tuple | None:
    coords = frozen(row["geocoordinates"]) or (None,)
    return None if None in coords else coords


def test_approx_distinct_profile(spark, tables):
    result = collect_dicts(profiling.approx_distinct_profile(spark, tables.folder))
    assert_rows_equal(
        [row["brand"] for row in result],
        {None, *(r["brand"] for r in tables.published)},
    )
    for estimate in result:
        rows = [
            row for row in tables.published if estimate["brand"] in (None, row["brand"])
        ]
        distinct_values = {
            "approx_places": {row["placeid"] for row in rows},
            "approx_postal_codes": {row["postalcode"] for row in rows} - {None},
            "approx_positions": set(map(position, rows)) - {None},
        }
        assert estimate["n_rows"] == len(rows)
        for name, values in distinct_values.items():
            assert abs(estimate[name] - len(values)) <= max(0.05 * len(values), 2)


def test_approx_fanout_quantiles(spark, tables):
    fanouts = defaultdict(list)
    for (brand, _), n in Counter(
        pick(row, "brand placeid") for row in tables.published
    ).items():
        fanouts[brand].append(n)
    result = profiling.approx_fanout_quantiles(spark, tables.folder)
    expected = [
        (b, percentile, len(ns), max(ns))
        for b, ns in fanouts.items()
        for percentile in (50, 90, 99)
    ]
    assert_rows_equal(result.drop("approx_rows"), expected)
    for brand, percentile, n_places, _, estimate in result.collect():
        assert estimate in fanouts[brand]
        assert (
            sum(n < estimate for n in fanouts[brand])
            <= (percentile + 1) / 100 * n_places + 1
        )
        assert (
            sum(n <= estimate for n in fanouts[brand])
            >= (percentile - 1) / 100 * n_places - 1
        )


def test_province_from_coordinates(spark, tables):
    ranges = sorted(tables["province_ranges"], key=lambda row: row["range_no"])

    def lookup_province(postal_code: str | None) -> str | None:
        digits = (postal_code or "").strip(" ")
        number = int(digits) if digits.isascii() and digits.isdigit() else -1
        return next(
            (row["province"] for row in ranges if row["lo"] <= number <= row["hi"]),
            None,
        )

    points = {
        (row["placeid"], *coords, lookup_province(row["postalcode"]))
        for row in tables.feed_rows
        if row["placeid"] is not None
        and (coords := position(row))
        and "NaN" not in coords
        if abs(coords[0]) <= 90 and abs(coords[1]) <= 180 and coords != (0, 0)
    }
    result = imputation.province_from_coordinates(spark, tables.folder)
    assert_rows_equal(
        result.drop("predicted_province"),
        [(*p, assign_split(p[0], p[3])) for p in points],
    )

    rows = collect_dicts(result)
    train_provinces = {row["province"] for row in rows if row["split"] == "train"}
    assert {row["predicted_province"] for row in rows} <= train_provinces
    predictions = {pick(row, "latitude longitude predicted_province") for row in rows}
    assert len(predictions) == len({prediction[:2] for prediction in predictions})


def test_province_model_outperforms_nearest_centroid_baseline(spark):
    result = imputation.province_from_coordinates(spark, str(get_data_dir("sf0.1")))
    train, held_out = split_train_test(collect_dicts(result))
    points_by_province = defaultdict(list)
    for row in train:
        points_by_province[row["province"]].append(pick(row, "latitude longitude"))
    centroids = {
        name: tuple(map(median, zip(*points)))
        for name, points in points_by_province.items()
    }

    def predict_baseline(row: dict) -> str:
        return min(
            centroids,
            key=lambda name: dist(centroids[name], pick(row, "latitude longitude")),
        )

    accuracy = mean(row["predicted_province"] == row["province"] for row in held_out)
    assert accuracy > mean(predict_baseline(row) == row["province"] for row in held_out)


def test_missing_service_model(spark, tables):
    distinct_records = {
        frozen(row): row for row in tables.feed_rows if "handoverservices" in row
    }
    expected = []
    for row in distinct_records.values():
        services = row["handoverservices"]
        has_pickup = None if services is None else int("PICKUP" in services)
        feature_ids = [
            (row[struct] or {}).get("id") for struct in ("ensign", "placetype")
        ]
        if (place_id := row["placeid"]) is not None:
            expected.append(
                (
                    row["brand"],
                    place_id,
                    *feature_ids,
                    has_pickup,
                    assign_split(place_id, has_pickup),
                )
            )
    result = imputation.missing_service_model(spark, tables.folder)
    assert_rows_equal(result.drop("probability"), expected)
    assert all(0 <= row["probability"] <= 1 for row in collect_dicts(result))


def test_service_model_is_no_worse_than_place_type_rate_baseline(spark):
    result = imputation.missing_service_model(spark, str(get_data_dir("sf0.1")))
    train, held_out = split_train_test(collect_dicts(result))
    labels_by_type = defaultdict(list)
    for row in train:
        labels_by_type[row["placetype_id"]].append(row["has_pickup"])
        labels_by_type["any"].append(row["has_pickup"])
    rates = {place_type: mean(labels) for place_type, labels in labels_by_type.items()}

    baseline_probs = [rates.get(row["placetype_id"], rates["any"]) for row in held_out]
    baseline_mse = mean(
        (prob - row["has_pickup"]) ** 2 for prob, row in zip(baseline_probs, held_out)
    )
    model_mse = mean((row["probability"] - row["has_pickup"]) ** 2 for row in held_out)
    assert model_mse <= baseline_mse + 0.01
