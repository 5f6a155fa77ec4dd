"""Pairwise Pearson correlation of return series, computed on each pair's overlapping dates.

The large-scale search takes one vector row per series: `commodity`, `days` and `values`.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    percentile_approx,
    pmod,
    size,
    xxhash64,
)

from pricelake.functions.statistics import pearson
from pricelake.operators.joins import lookup_join, union_by_name
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint

PAIR_SCHEMA = "commodity_a STRING, commodity_b STRING"
CORRELATED_PAIR_SCHEMA = f"{PAIR_SCHEMA}, n_days BIGINT, correlation DOUBLE"

# Approximate number of series per tile. Each task compares two tiles.
SIGNATURES_PER_TILE = 512

SIGNATURE_BITS = 512
# Target number of uncorrelated series per LSH bucket, which determines the bits per band.
SERIES_PER_BUCKET = 256
MIN_BAND_BITS = 4
# The base bands, shared by all series, cover lengths up to this quantile. Longer series need more.
LENGTH_QUANTILE = 0.99
# Accepted false negative rate: the chance that the worst-case qualifying pair shares no bucket.
MISS_RATE = 0.01
# Hamming distance allowed above that pair's expected distance, in standard deviations.
SCREEN_SIGMAS = 3

PairComparator = Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame]


def compute_correlation_matrix(returns_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Compute the correlation matrix for the small set of commodities in `names_df`.

    `returns_df` has `commodity`, `data_ref` and `ret`. Every pair gets a row, including pairs with
    no overlapping dates.
    """
    num_partitions = returns_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = returns_df.repartition(num_partitions, "data_ref")
    left_df, right_df = (
        partitioned_df.selectExpr(
            "data_ref", f"commodity AS commodity_{side}", f"ret AS {side}"
        )
        for side in "ab"
    )
    pair_cols = ["commodity_a", "commodity_b"]
    is_ordered = "commodity_a < commodity_b"
    correlations_df = (
        left_df.join(right_df, "data_ref")
        .where(is_ordered)
        .groupBy(*pair_cols)
        .agg(count("*").alias("n_days"), pearson("a", "b").alias("correlation"))
    )
    all_pairs_df = names_df.agg(collect_list("commodity").alias("names"))
    for name in pair_cols:
        all_pairs_df = all_pairs_df.withColumn(name, explode("names"))
    return (
        all_pairs_df.where(is_ordered)
        .select(*pair_cols)
        .join(correlations_df, pair_cols, "left")
        .fillna({"n_days": 0})
    )


def find_correlated_pairs(
    vectors: DataFrame, threshold: float, min_days: int
) -> DataFrame:
    """Find pairs with at least `min_days` overlapping dates and a correlation >= `threshold`.

    Uses locality-sensitive hashing (LSH) with random hyperplane signatures (Charikar, 2002). Two
    series are compared only if they match on all bits of some band, and become candidates only if
    the Hamming distance between their signatures is within a limit based on their lengths.
    Candidates are then verified exactly, so there are no false positives, but a few qualifying
    pairs may be missed.

    Longer series need more bands. Beyond the base bands for typical lengths, each series gets the
    extra bands it needs to collide with the longest series. In those bands, only pairs that include
    an unusually long series are compared.
    """
    vectors = checkpoint(vectors.where(size("days") >= min_days))
    length = size("days")
    series_count, typical_length, max_length, total_returns = vectors.agg(
        count("*"),
        percentile_approx(length, LENGTH_QUANTILE),
        F.max(length),
        F.sum(length),
    ).first()
    typical_length, max_length = typical_length or min_days, max_length or min_days
    band_bits = max(
        math.ceil(math.log2(max(series_count, 1) / SERIES_PER_BUCKET)), MIN_BAND_BITS
    )

    def bit_mismatch_prob(lengths: np.ndarray | float) -> np.ndarray:
        # Non-overlapping dates reduce the cosine similarity between the two vectors.
        return np.arccos(threshold * min_days / lengths) / np.pi

    def required_band_count(length_a: int, length_b: int) -> int:
        collision_prob = (
            1 - bit_mismatch_prob(math.sqrt(length_a * length_b))
        ) ** band_bits
        return math.ceil(math.log(MISS_RATE) / math.log1p(-collision_prob))

    def get_extra_bands(length: int) -> range:
        return range(
            required_band_count(typical_length, typical_length),
            required_band_count(length, max_length),
        )

    def filter_by_hamming_distance(
        pdf: pd.DataFrame, left: np.ndarray, right: np.ndarray
    ) -> pd.DataFrame:
        words = np.frombuffer(b"".join(pdf["signature"]), np.uint64).reshape(
            len(pdf), -1
        )
        lengths = pdf["length"].to_numpy(float)
        mismatch_prob = bit_mismatch_prob(np.sqrt(lengths[left] * lengths[right]))
        expected_distance = SIGNATURE_BITS * mismatch_prob
        max_distance = expected_distance + SCREEN_SIGMAS * np.sqrt(
            expected_distance * (1 - mismatch_prob)
        )
        is_candidate = (
            np.bitwise_count(words[left] ^ words[right]).sum(axis=1) <= max_distance
        )
        return _name_pairs(pdf, left[is_candidate], right[is_candidate])

    base_bands = range(required_band_count(typical_length, typical_length))
    bucketed_df = _bucketed_signatures(
        vectors, band_bits, lambda _: base_bands, probes=True
    )
    if get_extra_bands(max_length):
        long_df = vectors.where(length > typical_length)
        typical_df = vectors.where(length <= typical_length)
        long_df = checkpoint(
            _bucketed_signatures(long_df, band_bits, get_extra_bands, probes=True)
        )
        typical_df = _bucketed_signatures(
            typical_df, band_bits, get_extra_bands, probes=False
        )
        probed_buckets_df = long_df.select("bucket").distinct()
        matched_df = lookup_join(
            typical_df, probed_buckets_df, ["bucket"], "semi", max_rows=long_df.count()
        )
        bucketed_df = union_by_name(bucketed_df, long_df, matched_df)
    buckets = Series(checkpoint(bucketed_df), "bucket")
    tile_counts_df = buckets.summarize(
        ceil(count("*") / SIGNATURES_PER_TILE).alias("tiles")
    )
    collisions_df = _compare_in_tiles(
        buckets.attach(tile_counts_df), filter_by_hamming_distance, PAIR_SCHEMA
    )
    pairs_df = candidates_df = checkpoint(collisions_df.distinct())
    for side in ("a", "b"):
        join_key = f"commodity_{side}"
        lookup_df = vectors.selectExpr(
            f"commodity AS {join_key}",
            f"days AS days_{side}",
            f"values AS values_{side}",
        )
        # When estimating the lookup size, count each vector as one row per day.
        pairs_df = lookup_join(
            pairs_df,
            lookup_df,
            [join_key],
            max_rows=total_returns or 0,
            sizes=candidates_df.groupBy(join_key).count(),
        )
    return pairs_df.mapInPandas(_verify_candidates, CORRELATED_PAIR_SCHEMA).where(
        (col("n_days") >= min_days) & (col("correlation") >= threshold)
    )


def _bucketed_signatures(
    vectors: DataFrame,
    band_bits: int,
    bands_for_length: Callable[[int], range],
    probes: bool,
) -> DataFrame:
    """Return one row per series and band for its length, with its `signature` and LSH `bucket`."""

    def compute_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            dates, returns = _align_by_date(batch["days"], batch["values"])
            centred = np.nan_to_num(
                returns - np.nanmean(returns, axis=1, keepdims=True)
            )
            bits = centred @ _hyperplanes(dates) > 0
            signatures = [row.tobytes() for row in np.packbits(bits, axis=1)]
            lengths = batch["days"].map(len)
            signatures_pdf = batch[["commodity"]].assign(
                length=lengths, signature=signatures
            )
            for length, row_indices in signatures_pdf.groupby("length").indices.items():
                bands = bands_for_length(int(length))
                group_bits = bits[row_indices]
                # Each band samples the same bit positions regardless of the total band count.
                shape = (bands.stop, band_bits)
                bit_positions = np.random.default_rng(0).integers(
                    SIGNATURE_BITS, size=shape
                )
                buckets = np.tile(
                    np.arange(bands.start, bands.stop), (len(row_indices), 1)
                )
                for position in bit_positions[bands.start :].T:
                    buckets = 2 * buckets + group_bits[:, position]
                yield signatures_pdf.iloc[row_indices].assign(
                    probes=probes, buckets=list(buckets)
                )

    # Drop constant series: their correlation is undefined and they would all share one signature.
    non_constant_df = vectors.where(array_min("values") < array_max("values"))
    schema = "commodity STRING, length INT, signature BINARY, probes BOOLEAN, buckets ARRAY<BIGINT>"
    signatures_df = non_constant_df.mapInPandas(compute_signatures, schema)
    return signatures_df.withColumn("bucket", explode("buckets")).drop("buckets")


def _compare_in_tiles(
    bucketed_df: DataFrame, comparator: PairComparator, schema: str
) -> DataFrame:
    """Compare each row where `probes` is true with the rest of its `bucket`, two tiles per task.

    `comparator` receives the rows of both tiles and the left and right row indices of each pair.
    """

    def compare_tiles(pdf: pd.DataFrame) -> pd.DataFrame:
        probes = pdf["probes"].to_numpy()
        probe_indices = np.flatnonzero(probes)
        left, right = np.nonzero(
            ~probes | (probe_indices[:, None] < np.arange(len(pdf)))
        )
        left = probe_indices[left]
        if pdf["lower"].iat[0] != pdf["upper"].iat[0]:
            tile_ids = pdf["tile"].to_numpy()
            is_cross_tile = tile_ids[left] != tile_ids[right]
            left = left[is_cross_tile]
            right = right[is_cross_tile]
        return comparator(pdf, left, right)

    return (
        bucketed_df.withColumn("tile", pmod(xxhash64("commodity"), "tiles"))
        .withColumn("partner", explode(expr("sequence(0, tiles - 1)")))
        .withColumns(
            {"lower": least("tile", "partner"), "upper": greatest("tile", "partner")}
        )
        .groupBy("bucket", "lower", "upper")
        .applyInPandas(compare_tiles, schema)
    )


def _verify_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        _, returns = _align_by_date(
            pd.concat([pairs["days_a"], pairs["days_b"]]),
            pd.concat([pairs["values_a"], pairs["values_b"]]),
        )
        yield pairs[["commodity_a", "commodity_b"]].assign(
            **_pearson(*np.split(returns, 2))
        )


def _hyperplanes(dates: np.ndarray) -> np.ndarray:
    """Generate random hyperplanes, one row per date, seeded by date to match across tasks."""
    generators = map(np.random.default_rng, dates.astype(np.uint32))
    return np.array(
        [generator.standard_normal(SIGNATURE_BITS) for generator in generators]
    )


def _align_by_date(days: pd.Series, values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct dates and a series-by-date matrix with NaN for missing values."""
    dates, col_indices = np.unique(np.concatenate(days.tolist()), return_inverse=True)
    matrix = np.full((len(days), len(dates)), np.nan)
    row_indices = np.repeat(np.arange(len(days)), days.map(len))
    matrix[row_indices, col_indices] = np.concatenate(values.tolist())
    return dates, matrix


def _pearson(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the overlapping day count and Pearson correlation of `x` and `y`, row by row."""
    overlap = ~(np.isnan(x) | np.isnan(y))
    n_days = overlap.sum(axis=1)

    def centre_rows(values: np.ndarray) -> np.ndarray:
        # Subtract the row maximum first, so a constant row is exactly zero and its correlation NaN.
        row_max = np.max(values, axis=1, where=overlap, initial=-np.inf, keepdims=True)
        values = np.where(overlap, values - row_max, 0)
        return np.where(
            overlap, values - values.sum(axis=1, keepdims=True) / n_days[:, None], 0
        )

    with np.errstate(divide="ignore", invalid="ignore"):
        x, y = centre_rows(x), centre_rows(y)
        correlation = np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    return {"n_days": n_days, "correlation": np.clip(correlation, -1, 1)}


def _name_pairs(pdf: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    names = pdf["commodity"].to_numpy()
    return pd.DataFrame(
        {
            "commodity_a": np.minimum(names[left], names[right]),
            "commodity_b": np.maximum(names[left], names[right]),
        }
    )
