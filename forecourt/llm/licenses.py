"""Licence notice detection using only built-in DataFrame functions.

Each passage is classified by a sparse logistic regression on word unigrams and bigrams. One class
is `unknown`, and its probability is calibrated on held-out examples. A predicted family is
accepted only if the passage also contains most of one of that family's templates.

Notices are often line-wrapped, so each paragraph between blank lines is a passage. A passage gets
only one family, but a paragraph may contain several notices, so each line is also a passage, as is
each span of lines up to one that ends a sentence.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from forecourt.llm.license_templates import HARD_NEGATIVES, TEMPLATES
from forecourt.llm.tables import literal_table
from forecourt.llm.texts import select_id_and_text
from forecourt.session import materialize

UNKNOWN = "unknown"

_LINE_BREAK = r"[\r\n]+"
_BLANK_LINE = r"\n\s*\n|\r\r(?!\n)"
_SENTENCE_END = r"[.!?][^\p{L}\p{N}.!?]*$"
# Boundary levels: the largest text unit that ends at a given line.
_LINE, _SENTENCE, _PARAGRAPH = range(3)
_NUM_BUCKETS = 1024
_NUM_VARIANTS = 24
_CALIBRATION_FOLDS = 4
_MAX_EXAMPLE_LENGTH = 2000
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
# Corpus paragraphs that match this pattern are not used as `unknown` examples.
_LEGAL_WORDS = r"(?i)licen[cs]|rights|copy|permi(ssion|tted)|public domain"


def _words(text: Column) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licence"), lit("license")), lit(r"[\p{L}\p{N}]+"), 0
    )


def _bigram_hashes(words: Column) -> Column:
    """Hash each pair of adjacent words."""
    count = greatest(F.size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: xxhash64(a, b)
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that Spark does not re-evaluate them in later filters."""
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(row)))


def _ngram_hashes(words: Column, bigrams: Column) -> Column:
    return concat(transform(words, lambda word: xxhash64(word)), bigrams)


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add hashed n-grams of each `paragraph`: `pairs` (bigrams), `grams` (unigrams and bigrams)."""
    tokenized = _with_columns_evaluated_once(paragraphs, words=_words(col("paragraph")))
    tokenized = _with_columns_evaluated_once(
        tokenized, pairs=_bigram_hashes(col("words"))
    )
    return tokenized.withColumn(
        "grams", _ngram_hashes(col("words"), col("pairs"))
    ).drop("words")


@dataclass(frozen=True)
class LicenseModel:
    """A paragraph classifier whose size depends on the templates, not on the corpus.

    `weights` has one row: an array of small maps from n-gram to per-class weights. `templates` also
    has one row: a map from family to the bigrams of each template. Class 0 is `unknown`.
    """

    classes: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame
    temperature: float = 1.0
    unknown_offset: float = 0.0


def _lookup_weights(ngram: Column) -> Column:
    return get("buckets", ngram.bitwiseAND(_NUM_BUCKETS - 1).cast("int"))[ngram]


def _filter_weighted_ngrams(ngrams: Column) -> Column:
    """Return the distinct n-grams that have weights in `buckets`."""
    return array_distinct(
        F.filter(ngrams, lambda ngram: isnotnull(_lookup_weights(ngram)))
    )


def _with_logits(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add `logits`: the intercepts plus the weights of each distinct n-gram known to the model."""
    logits = aggregate(
        _filter_weighted_ngrams(col("grams")),
        lit(model.intercepts),
        lambda acc, ngram: zip_with(acc, _lookup_weights(ngram), lambda a, b: a + b),
    )
    with_model = paragraphs.withColumn("buckets", model.weights.scalar())
    return _with_columns_evaluated_once(with_model, logits=logits).drop("buckets")


def _calibrated_odds(temperature: Column | float, offset: Column | float) -> Column:
    """Compute the calibrated odds of each class from `logits`."""
    return transform(
        "logits",
        lambda logit, label: exp(
            least(
                (logit + when(label == 0, offset).otherwise(0)) / temperature, lit(600)
            )
        ),
    )


def _build_training_examples(notices: DataFrame, negatives: list[str]) -> DataFrame:
    """Build labelled paragraphs from augmented notices and negative examples.

    Some variants of each notice have words dropped, and some have a negative example prepended.
    """

    def variant_hash(*salts: Column | int) -> Column:
        return xxhash64("notice", "variant", *map(lit, salts))

    negatives_df = literal_table(
        notices.sparkSession, enumerate(negatives or [""]), "pick bigint, prose string"
    )
    variants = notices.withColumn(
        "variant", explode(sequence(lit(0), lit(_NUM_VARIANTS - 1)))
    )
    words = split("notice", " ")
    keep_all_words = (col("variant") < _NUM_VARIANTS // 2) | (F.size(words) < 8)
    noisy_notice = array_join(
        F.filter(words, lambda _, i: keep_all_words | (pmod(variant_hash(i), 10) > 0)),
        " ",
    )
    negative_index = pmod(variant_hash(-1), len(negatives) or 1)
    with_context = variants.withColumn("pick", negative_index).join(
        broadcast(negatives_df), "pick"
    )
    paragraph = concat_ws(
        " ", when(col("variant") % 3 == 0, col("prose")), noisy_notice
    )
    labelled = with_context.select(
        "label", paragraph.alias("paragraph"), col("variant").alias("fold")
    )
    return labelled.union(negatives_df.select(lit(0), "prose", "pick"))


def _fit(examples: DataFrame, vocabulary: list[int]) -> tuple[list[float], DataFrame]:
    """Fit the regression and return its intercepts and non-zero weights in `LicenseModel` form."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), inputCol="grams", outputCol="features", binary=True
    )
    vectorized = vectorizer.transform(
        examples.withColumn("grams", col("grams").cast("array<string>"))
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
    )
    fitted = regression.fit(
        vectorized.coalesce(1).sortWithinPartitions("paragraph", "label")
    )
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for ngram, weights in zip(
        vocabulary, fitted.coefficientMatrix.toArray().T.round(3)
    ):
        if weights.any():
            buckets[ngram % _NUM_BUCKETS][ngram] = weights.tolist()
    entries = [
        [{"gram": g, "weights": w} for g, w in bucket.items()] for bucket in buckets
    ]
    ddl = "entries array<array<struct<gram: bigint, weights: array<double>>>>"
    table = literal_table(examples.sparkSession, [[entries]], ddl)
    maps = transform("entries", lambda bucket: map_from_entries(bucket)).alias(
        "buckets"
    )
    return fitted.interceptVector.toArray().tolist(), materialize(table.select(maps))


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Grid-search the temperature and `unknown` offset that minimise log loss on the examples."""
    grid = _with_logits(examples, model).withColumn(
        "temperature", explode(lit(list(_TEMPERATURES)))
    )
    grid = grid.withColumn("offset", explode(lit(list(_UNKNOWN_OFFSETS))))
    grid = _with_columns_evaluated_once(
        grid, odds=_calibrated_odds(col("temperature"), col("offset"))
    )
    total = aggregate("odds", lit(0.0), lambda a, b: a + b)
    loss = F.round(F.sum(-log(get("odds", col("label")) / total)), 6).alias("loss")
    losses = grid.groupBy("temperature", "offset").agg(loss)
    best = losses.orderBy("loss", "temperature", "offset").first()
    return replace(model, temperature=best.temperature, unknown_offset=best.offset)


def _extract_line_features(
    docs: DataFrame, model: LicenseModel, separator: str
) -> DataFrame:
    """Return feature arrays for each document, with one entry per line.

    `pairs` holds the line's bigrams, `grams` its weighted n-grams, `ends` its boundary level, and
    `seams` the bigram of its last word and the first word of the next line.
    """

    def boundary_level(line: Column, i: Column) -> Column:
        borders_blank = (F.size(get("words", i)) == 0) | (
            F.size(get("words", i + 1)) == 0
        )
        ends_paragraph = (
            borders_blank
            | (i == F.size("lines") - 1)
            | get("breaks", i).rlike(_BLANK_LINE)
        )
        return (
            when(ends_paragraph, _PARAGRAPH)
            .when(line.rlike(_SENTENCE_END), _SENTENCE)
            .otherwise(_LINE)
        )

    def cross_line_bigram(words: Column, i: Column) -> Column:
        return xxhash64(try_element_at(words, lit(-1)), get(get("words", i + 1), 0))

    features = _with_columns_evaluated_once(
        select_id_and_text(docs),
        lines=split("text", separator),
        breaks=regexp_extract_all("text", lit(separator), 0),
    )
    features = _with_columns_evaluated_once(features, words=transform("lines", _words))
    features = _with_columns_evaluated_once(
        features,
        pairs=transform("words", _bigram_hashes),
        ends=transform("lines", boundary_level),
        seams=transform("words", cross_line_bigram),
    )
    ngrams = zip_with(
        "words",
        "pairs",
        lambda words, bigrams: _filter_weighted_ngrams(_ngram_hashes(words, bigrams)),
    )
    features = _with_columns_evaluated_once(
        features.withColumn("buckets", model.weights.scalar()), grams=ngrams
    )
    return features.select("doc_id", "pairs", "grams", "ends", "seams")


def _line_spans(unit: int) -> Column:
    """Return the (`position`, `lines`) span of each `unit`, unless it duplicates a smaller unit."""
    line_numbers = sequence(lit(0), F.size("ends") - 1)
    spans = zip_with(
        F.filter(line_numbers, lambda i: (i == 0) | (get("ends", i - 1) >= unit)),
        F.filter(line_numbers, lambda i: get("ends", i) >= unit),
        lambda first, last: struct(
            first.alias("position"), (last - first + 1).alias("lines")
        ),
    )

    def is_compound(span: Column) -> Column:
        return array_contains(
            F.slice("ends", span["position"] + 1, span["lines"]), unit - 1
        )

    return spans if unit == _LINE else F.filter(spans, is_compound)


def _build_passages(docs: DataFrame, model: LicenseModel, separator: str) -> DataFrame:
    """Build each passage's `pairs` and `grams` from its lines, so text is tokenized only once."""

    def build_passage(span: Column) -> Column:
        start, count = span["position"] + 1, span["lines"]
        cross_line_bigrams = F.slice("seams", start, count - 1)
        features = (
            concat(flatten(F.slice(name, start, count)), cross_line_bigrams).alias(name)
            for name in ("pairs", "grams")
        )
        return struct(
            span["position"].alias("position"), count.alias("lines"), *features
        )

    spans = concat(*map(_line_spans, (_LINE, _SENTENCE, _PARAGRAPH)))
    return _extract_line_features(docs, model, separator).select(
        "doc_id", inline(transform(spans, build_passage))
    )


def _sample_negative_paragraphs(docs: DataFrame, size: int) -> list[str]:
    """Return a deterministic sample of paragraphs that contain no legal terms.

    Documents are downsampled first; otherwise every partition would return a full-size sample.
    """
    hashed = select_id_and_text(docs).withColumn("lot", xxhash64("doc_id", "text"))
    downsampled = hashed.filter(
        pmod(xxhash64("lot"), docs.count() // (4 * size) or 1) == 0
    )
    lines = split("text", _LINE_BREAK)
    candidates = _with_columns_evaluated_once(
        downsampled, prose=get(lines, pmod("lot", F.size(lines)).cast("int"))
    )
    is_eligible = (length("prose") <= _MAX_EXAMPLE_LENGTH) & ~col("prose").rlike(
        _LEGAL_WORDS
    )
    sample = (
        candidates.filter(is_eligible)
        .select("lot", "prose")
        .orderBy("lot", "prose")
        .limit(size)
    )
    return [row.prose for row in sample.collect()]


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Iterable[str] = HARD_NEGATIVES,
    *,
    sample_paragraphs: int = 1000,
) -> LicenseModel:
    """Fit and calibrate the classifier on augmented variants of each family's `templates`.

    The `unknown` class is trained on `hard_negatives` and up to `sample_paragraphs` paragraphs from
    `docs` without legal terms, one per document. With an empty corpus, only the former are used.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *templates]
    texts_by_class = [hard_negatives, *templates.values()]
    labelled = [
        (label, notice)
        for label, texts in enumerate(texts_by_class)
        for notice in texts
    ]
    notices = materialize(literal_table(spark, labelled, "label int, notice string"))

    examples = materialize(
        _with_ngrams(
            _build_training_examples(
                notices, _sample_negative_paragraphs(docs, sample_paragraphs)
            )
        )
    )

    notice_ngrams = materialize(
        _with_ngrams(notices.withColumnRenamed("notice", "paragraph"))
    )
    vocabulary = sorted(
        {
            ngram
            for row in notice_ngrams.select("grams").collect()
            for ngram in row.grams
        }
    )
    by_class = notice_ngrams.groupBy("label").agg(
        collect_list(array_distinct("pairs")).alias("all")
    )
    template_bigrams = materialize(
        by_class.agg(map_from_entries(collect_list(struct("label", "all"))))
    )
    is_holdout = col("fold") % _CALIBRATION_FOLDS == 1
    model = LicenseModel(
        classes, *_fit(examples.filter(~is_holdout), vocabulary), template_bigrams
    )
    return _calibrate(model, examples.filter(is_holdout))


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, separator: str = _LINE_BREAK
) -> DataFrame:
    """Return each passage's `doc_id`, `position`, `lines`, predicted `family` and `probability`.

    `position` is the passage's first line number and `lines` is its line count. Lines are split on
    the regex `separator`. A line without words, such as a bare comment marker, counts as blank.

    `similarity` is the largest fraction of a template's bigrams found in the passage, over that
    family's templates, or 0 for `unknown`. Ties go to the earliest class, with `unknown` first.
    """
    scored = _with_logits(_build_passages(docs, model, separator), model)
    scored = _with_columns_evaluated_once(
        scored, odds=_calibrated_odds(model.temperature, model.unknown_offset)
    )
    label = (array_position("odds", array_max("odds")) - 1).cast("int")
    templates = model.templates.scalar()[col("label")]
    scored = _with_columns_evaluated_once(scored, label=label).withColumn(
        "templates", templates
    )

    def containment(template: Column) -> Column:
        return try_divide(F.size(array_intersect(template, "pairs")), F.size(template))

    containment_scores = transform("templates", containment)
    return _with_columns_evaluated_once(
        scored,
        family=lit(model.classes)[col("label")],
        probability=array_max("odds") / aggregate("odds", lit(0.0), lambda a, b: a + b),
        similarity=zeroifnull(when(col("label") > 0, array_max(containment_scores))),
    ).select("doc_id", "position", "lines", "family", "probability", "similarity")


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    probability: float = 0.5,
    similarity: float = 0.7,
    separator: str = _LINE_BREAK,
) -> DataFrame:
    """Return the best-matching `license` and all confirmed `notices` (best first) per `doc_id`.

    Each notice is a family's best match, as (similarity, probability, family, position). A passage
    is confirmed if it meets both the `probability` and `similarity` thresholds. Its position is its
    first line number. Lines are split on the regex `separator`.

    A document without a notice, including a null or empty one, gets the licence `unknown`. Rows
    with the same id, including null, are treated as one document.
    """
    is_confirmed = (col("probability") >= probability) & (
        col("similarity") >= similarity
    )
    is_confirmed &= col("family") != UNKNOWN
    notice = when(
        is_confirmed, struct("similarity", "probability", "family", "position")
    )
    best_per_family = (
        classify_paragraphs(docs, model, separator)
        .filter(is_confirmed | (col("position") == 0))
        .groupBy("doc_id", "family")
        .agg(F.max(notice).alias("notice"))
    )
    doc_notices = best_per_family.groupBy("doc_id").agg(
        sort_array(collect_list("notice"), asc=False).alias("notices")
    )
    top_family = coalesce(get("notices", 0)["family"], lit(UNKNOWN))
    return doc_notices.select("doc_id", top_family.alias("license"), "notices")
