"""License detection with MinHash LSH retrieval and exact verification, using only built-in Spark functions.

Words are lowercased runs of letters and digits, and shingles are word bigrams. Documents are split into overlapping
windows of shingles, and templates into chunks guaranteed to fit in one window. When a window and a chunk collide in a
MinHash band, the chunk's template is verified against the text around the window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.bounds import batch_by_size
from tallyhouse.llm.columns import evaluate_once, column
from tallyhouse.llm.license_templates import (
    LICENSE_TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from tallyhouse.sources.literals import create_literal_table

# Maximum total characters per broadcast batch of templates. Each additional batch rescans the documents.
MAX_TEMPLATE_CHARS = 4_000_000


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: `window` shingles per window, `stride` between window starts, and `rows` MinHash values per band.

    Windows must be short so that a three-word notice covers much of one. A passage matches if it contains at least the
    fraction `containment` of a template's shingles. `miss` is the maximum false negative probability.
    """

    window: int = 4
    stride: int = 2
    rows: int = 2
    containment: float = 0.8
    miss: float = 1e-4

    def __post_init__(self):
        if not (
            1 < self.stride <= self.window
            and self.rows > 0
            and 0 < self.containment <= 1
            and 0 < self.miss < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def piece(self) -> int:
        """The template chunk size: the longest run of shingles that fits in one window at any offset."""
        return self.window - self.stride + 1

    def needed(self, distinct: int) -> int:
        """Return the minimum number of a template's distinct shingles required for a match."""
        return math.ceil(round(self.containment * distinct, 9))

    def bands(self, shingles: int, distinct: int) -> int:
        """Return the number of bands needed to keep a template's false negative probability within `miss`.

        A chunk and its window collide in a band with probability `jaccard ** rows`. Each matching shingle raises that
        probability. The bound assumes the worst case, where the missing shingles are those that contribute most.
        """
        gains = []
        for start in range(0, shingles, self.piece):
            size = min(self.piece, shingles - start)
            neg_log_miss = [
                -math.log1p(-((overlap / (self.window + size - overlap)) ** self.rows))
                for overlap in range(size + 1)
            ]
            gains += [
                curr - prev
                for prev, curr in zip(neg_log_miss, neg_log_miss[1:], strict=False)
            ]
        return math.ceil(
            -math.log(self.miss) / sum(sorted(gains)[: self.needed(distinct)])
        )


def _extract_shingles(text: Column) -> Column:
    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(next_words, lambda word, i: concat_ws(" ", words[i], word))

    return evaluate_once(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0),
        build_bigrams,
    )


def _with_band_keys(
    df: DataFrame, length: int, stride: int, num_bands: Column, rows_per_band: int
) -> DataFrame:
    """Explode `shingles` into one row per window and band, with the window's `start` and the band's `key`."""
    last_index = F.size("shingles") - 1
    windows = df.withColumn(
        "start",
        explode(when(last_index >= 0, sequence(lit(0), last_index, lit(stride)))),
    )
    hash_cols = {
        f"member{i}": xxhash64(col("shingles")[least(col("start") + i, last_index)])
        for i in range(length)
    }
    banded = windows.withColumns(hash_cols).withColumn(
        "band", explode(sequence(lit(0), num_bands - 1))
    )
    minhashes = [
        least(
            *(
                xxhash64(col(name).bitwiseXOR(col("band") * rows_per_band + row))
                for name in hash_cols
            ),
            lit(None),
        )
        for row in range(rows_per_band)
    ]
    return banded.withColumn("key", xxhash64(*minhashes)).drop("band", *hash_cols)


def _prepared(
    spark: SparkSession, templates: Sequence[LicenseTemplate], lsh_config: LshConfig
) -> tuple[DataFrame, int]:
    """Return the templates with their shingles and band counts (`bands`), and the maximum band count."""
    schema = "template int, license string, terms string, text string, required string"
    templates_df = create_literal_table(
        spark, [(i, *template) for i, template in enumerate(templates)], schema
    )
    shingled = templates_df.withColumns(
        {
            "shingles": _extract_shingles(col("text")),
            "required": _extract_shingles(col("required")),
        }
    )
    sizes = shingled.select(
        F.size("shingles"), F.size(array_distinct("shingles"))
    ).collect()
    if not all(distinct for _, distinct in sizes):
        raise ValueError("a template needs at least two words")
    band_counts = [lsh_config.bands(*size) for size in sizes]
    min_overlaps = [lsh_config.needed(distinct) for _, distinct in sizes]
    lsh_cols = {
        "bands": lit(band_counts)[col("template")],
        "needed": lit(min_overlaps)[col("template")],
    }
    return shingled.withColumns(lsh_cols).drop("text"), max(band_counts)


def _match_templates(
    texts: DataFrame, templates: Sequence[LicenseTemplate], lsh_config: LshConfig
) -> DataFrame:
    """Return one row per LSH collision that passes exact verification.

    Both joins are broadcast, so they share a codegen stage with the windows and no array is copied or shuffled.
    """
    templates_df, max_bands = _prepared(texts.sparkSession, templates, lsh_config)
    chunks = _with_band_keys(
        templates_df, lsh_config.piece, lsh_config.piece, col("bands"), lsh_config.rows
    )
    index = chunks.select("key", "template", col("start").alias("offset"))
    windows = _with_band_keys(
        texts, lsh_config.window, lsh_config.stride, lit(max_bands), lsh_config.rows
    )
    template_shingles = templates_df.withColumnRenamed("shingles", "wording")
    candidates = windows.join(broadcast(index), "key").join(
        broadcast(template_shingles), "template"
    )

    # Allow as many inserted shingles as missing ones.
    slack = F.size("wording") - col("needed")
    passage_start = col("start") - col("offset") - slack
    passage = F.slice(
        "shingles",
        greatest(passage_start, lit(0)) + 1,
        F.size("wording") + 2 * slack + lsh_config.window,
    )
    overlap = F.size(array_intersect("wording", passage))
    matches = candidates.filter(
        (overlap >= col("needed")) & (F.size(array_except("required", passage)) == 0)
    )
    containment = overlap / F.size(array_distinct("wording"))
    return matches.select("id", "license", "terms", containment.alias("containment"))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    lsh_config: LshConfig = LshConfig(),
    key: str = "doc_id",
    text: str = "text",
    max_template_chars: int = MAX_TEMPLATE_CHARS,
) -> DataFrame:
    """Return the sorted `licenses` found in each key's text, their strictest `terms` and the highest `containment`.

    If nothing matches, as for null or empty text, `licenses` is empty and the other two are null. The containment
    threshold is inclusive. Rows with the same key, including null, count as one document. Other columns are ignored,
    and empty input returns no rows. The whole text is scanned, in time linear in its length.
    """
    input_df = documents.select(column(key).alias("id"), column(text).alias("text"))
    texts = input_df.select("id", _extract_shingles(col("text")).alias("shingles"))
    results = input_df.selectExpr(
        "id",
        "string(NULL) AS license",
        "string(NULL) AS terms",
        "double(NULL) AS containment",
    )
    for template_batch in batch_by_size(
        templates, lambda template: len(template.text), max_template_chars
    ):
        results = results.union(_match_templates(texts, template_batch, lsh_config))
    return results.groupBy(col("id").alias(key)).agg(
        sort_array(collect_set("license")).alias("licenses"),
        max_by(
            "terms", array_position(lit(list(LICENSE_CATEGORIES)), col("terms"))
        ).alias("terms"),
        F.max("containment").alias("containment"),
    )
