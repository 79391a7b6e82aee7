"""Test Walsh-Hadamard search and product quantization against an exact integer reference."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc_nulls_last, expr, lit, nullif

from fitsync.llm import queries
from fitsync.llm.vector_codes import (
    Quantizer,
    decode_vectors,
    encode_vectors,
    load_codebooks,
    save_codebooks,
    train_codebooks,
)
from fitsync.llm.walsh import nearest_entries, walsh_transform
from tests.llm.brute_force import compute_product_quantization


def create_vector_df(spark, rows, num_partitions: int = 3):
    schema = "vec_id long, embedding array<double>"
    return spark.createDataFrame(list(rows), schema).repartition(num_partitions)


def generate_random_vectors(count: int, dim: int) -> list[list[float]]:
    rng = random.Random(dim)
    return [[rng.uniform(-1, 1) for _ in range(dim)] for _ in range(count)]


def quantize_vectors(df, quantizer: Quantizer) -> tuple:
    codebooks = train_codebooks(df, quantizer)
    codes_df = encode_vectors(df, codebooks).orderBy(
        asc_nulls_last("vec_id"), "embedding"
    )
    return codebooks.entries.tolist(), [
        (row.code, row.error) for row in codes_df.collect()
    ]


@pytest.mark.parametrize("length", [1, 2, 4, 8, 32])
def test_walsh_basis_is_sequency_ordered_and_orthogonal(length):
    basis = walsh_transform(np.eye(length, dtype=np.int64)).T
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(length))
    assert np.array_equal(basis @ basis.T, length * np.eye(length))


@pytest.mark.parametrize("width", [1, 2, 3, 8, 11])
@pytest.mark.parametrize("largest", [2, 5000])
def test_pruned_search_finds_first_nearest_centroid(width, largest):
    values = np.random.default_rng(width).integers(-largest, largest, (2016, width))
    subvectors, centroids = values[16:], values[:16]
    distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
    indices, min_distances = nearest_entries(subvectors, centroids)
    assert np.array_equal(indices, distances.argmin(axis=1))
    assert (
        np.array_equal(min_distances, distances.min(axis=1))
        and min_distances.dtype == np.int64
    )


@pytest.mark.parametrize(
    "length, parts, partitions", [(16, 2, 1), (24, 8, 5), (10, 4, 3)]
)
def test_codes_match_reference_lloyd_algorithm(spark, length, parts, partitions):
    vectors = generate_random_vectors(200, length)
    vectors += [vectors[50]] * 100
    df = create_vector_df(spark, enumerate(vectors), partitions)
    assert quantize_vectors(df, Quantizer(parts, 5, 3)) == compute_product_quantization(
        vectors, parts, 5, 3
    )


def test_drops_invalid_vectors_pads_short_vectors_and_keeps_unused_centroids(spark):
    valid_rows = [
        (1, [0.5, -0.5]),
        (1, [0.5, -0.5]),
        (1, [0.75]),
        (2, []),
        (None, [-1e-9, 0.25]),
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    df = create_vector_df(
        spark, [*valid_rows, *((0, vector) for vector in invalid_vectors)]
    )
    df = df.withColumns({"code": lit(1), "error": lit("x"), "cell": lit("kept")})
    codebooks, codes = quantize_vectors(df, Quantizer(2, 16, 2))
    assert codebooks == [
        [[2048], [2048], [3072], [0], [-1]],
        [[-2048], [-2048], [0], [0], [1024]],
    ]
    assert codes == [
        (bytes(code), 0) for code in ([0, 0], [0, 0], [2, 2], [3, 2], [4, 4])
    ]
    assert encode_vectors(df, train_codebooks(df)).first().cell == "kept"


def test_large_components_do_not_lose_precision(spark):
    vectors = [
        *generate_random_vectors(30, 4),
        [3e5, -2e5, 1.0, 0.0],
        [1e30, 0.0, -1.7e308, 5.0],
    ]
    codebooks, codes = compute_product_quantization(vectors, 2, 2, 1)
    expected_codes = [(code, error if error < 2**63 else None) for code, error in codes]
    assert quantize_vectors(
        create_vector_df(spark, enumerate(vectors)), Quantizer(2, 2, 1)
    ) == (codebooks, expected_codes)
    assert expected_codes[-1][1] is None and expected_codes[-2][1] > 2**60


def test_error_equals_squared_distance_to_decoded_vector(spark):
    df = create_vector_df(spark, enumerate(generate_random_vectors(60, 8)))
    codebooks = train_codebooks(df, Quantizer(4, 4, 2))
    for row in decode_vectors(encode_vectors(df, codebooks), codebooks).collect():
        residual = np.floor(4096 * np.array(row.embedding)) - 4096 * np.array(
            row.decoded
        )
        assert row.error == residual @ residual
    with pytest.raises(Exception, match="up to 8 components"):
        encode_vectors(create_vector_df(spark, [(1, [0.0] * 9)]), codebooks).collect()


def test_empty_input_produces_empty_codebooks(spark):
    assert quantize_vectors(create_vector_df(spark, []), Quantizer(parts=2)) == (
        [[], []],
        [],
    )


@pytest.mark.parametrize("largest", [1.0, 1e30])
def test_saved_codebooks_round_trip_and_cannot_be_overwritten(spark, tmp_path, largest):
    vectors = [[largest] * 4, *generate_random_vectors(20, 4)]
    path = f"{tmp_path}/books/"
    df = create_vector_df(spark, enumerate(vectors))
    save_codebooks(spark, train_codebooks(df, Quantizer(2, 3, 1)), path)
    codebooks, (centroids, codes) = load_codebooks(
        spark, path
    ), compute_product_quantization(vectors, 2, 3, 1)
    assert codebooks.entries.tolist() == centroids
    assert (
        encode_vectors(df, codebooks)
        .orderBy("vec_id")
        .select("code", "error")
        .collect()
        == codes
    )
    with pytest.raises(FileExistsError):
        save_codebooks(spark, codebooks, path)


def test_empty_codebooks_can_be_saved_but_raise_on_encode(spark, tmp_path):
    save_codebooks(
        spark, train_codebooks(create_vector_df(spark, [])), f"{tmp_path}/books"
    )
    codebooks = load_codebooks(spark, f"{tmp_path}/books")
    with pytest.raises(Exception, match="trained on no vector"):
        encode_vectors(create_vector_df(spark, [(1, [0.0])]), codebooks).collect()


def test_label_error_is_null_when_any_error_overflows_int64(spark, tmp_path):
    vectors = [[0.0]] * 16 + [[1e12], [-1e12]]
    df = create_vector_df(spark, enumerate(vectors)).withColumn(
        "label", expr("vec_id > 14")
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    codes_df = queries.embedding_codes(spark, str(tmp_path)).orderBy("vec_id")
    errors = codes_df.select("error", "label_error").collect()
    assert errors == [*[(0, 0)] * 15, (0, None), (None, None), (None, None)]


def test_sample_embeddings_with_null_labels_match_reference(spark, samples, tmp_path):
    input_df = spark.read.parquet(str(samples / "sf0.01" / "embeddings.parquet"))
    input_df = input_df.withColumn("label", nullif("label", lit(3)))
    input_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    data = pq.read_table(tmp_path / "embeddings.parquet").sort_by("vec_id").to_pydict()
    codebooks, codes = compute_product_quantization(data["embedding"], 8, 16, 6)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for label, (_, error) in zip(data["label"], codes):
        error_by_label[label] += error
    assert sorted(queries.embedding_codes(spark, str(tmp_path)).collect()) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, (code, error) in zip(data["vec_id"], data["label"], codes)
    ]
