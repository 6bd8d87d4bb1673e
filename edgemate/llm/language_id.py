"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Text is parsed greedily from left to right into the longest phrases found in a language's sample,
using a suffix automaton that takes one step per byte. Larger samples produce longer matches, so
each phrase costs the logarithm of the sample size. The total estimates the text's cross-entropy,
and the language with the lowest estimate is predicted.
"""

import pickle
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from edgemate.errors import EdgemateError
from edgemate.llm.batches import (
    slice_batches,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
)
from edgemate.llm.documents import doc_id
from edgemate.llm.suffix_automaton import SuffixAutomaton, build_automaton
from edgemate.plans.checkpoints import store
from edgemate.plans.tasks import register_modules_by_value

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_PASSAGE_CHARS = 256
# Oversample passages by this factor because their distinct count is approximate.
OVERSAMPLING = 8
# Texts are split into blocks parsed in parallel, so long texts take no more steps than short ones.
# Phrases continue across block boundaries, so the block size does not affect results.
BLOCK_BYTES = 512
# Scale the likelihood to this many bytes. Over a whole text, the score would almost always be 1.
EVIDENCE_BYTES = 2

LanguageModels = Mapping[str, SuffixAutomaton]


def learn_languages(
    docs: DataFrame, passages: int = 1000, max_languages: int = 200
) -> LanguageModels:
    """Build one suffix automaton per ``lang`` from the rows whose ``text`` contains a letter.

    Each language uses at most ``passages`` distinct passages of up to 256 characters, sampled by
    hash from all of its text; the default yields an automaton of about 5 MB. Rows with a null
    ``lang`` are ignored. Raises ``EdgemateError`` if the language count exceeds ``max_languages``.
    """
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{MAX_PASSAGE_CHARS}}}"), 0)
    labelled = docs.select("lang", explode(chunks).alias("passage")).dropna()
    labelled = labelled.filter(col("passage").rlike(LETTER))
    totals = store(
        labelled.groupBy("lang").agg(approx_count_distinct("passage").alias("stock"))
    )
    if totals.rows > max_languages:
        raise EdgemateError(
            f"{totals.rows} languages are more than the limit of {max_languages}"
        )

    sample_key = xxhash64("passage") / 2.0**64 + 0.5
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "passage"))
    model_rows = (
        labelled.join(broadcast(totals.df), "lang")
        .filter(sample_key * col("stock") <= OVERSAMPLING * passages)
        .distinct()
        .select(
            "lang", rank.alias("rank"), _normalize_text(col("passage")).alias("text")
        )
        .filter(col("rank") <= passages)
        .repartition(max(totals.rows, 1), "lang")
        .groupBy("lang")
        .applyInArrow(_build_language_automaton, "lang string, automaton binary")
        .collect()
    )
    totals.release()
    return {
        row.lang: SuffixAutomaton(*pickle.loads(row.automaton)) for row in model_rows
    }


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each row using only its full text.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``mean_match``. ``score`` is the predicted
    language's likelihood for two average bytes of the text, normalised across languages, so it is
    lower for mixed-language text of any length. ``mean_match`` is that language's mean phrase
    length in bytes. Ties go to the first language in sort order. If the text is null or has no
    letters, or there are no models, the prediction is ``und`` and both metrics are zero.
    """
    languages = sorted(models)
    automata = [models[lang] for lang in languages]
    nats_per_phrase = np.log([[automaton.size] for automaton in automata])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sizes = pc.binary_length(batch["text"]).to_numpy()
            lang_indexes = np.full(len(batch), len(languages))
            score, mean_match = np.zeros((2, len(batch)))
            if languages and (has_text := sizes > 0).any():
                phrase_counts = _cross_parse(batch["text"].filter(has_text), automata)
                cost = (
                    phrase_counts * nats_per_phrase * (EVIDENCE_BYTES / sizes[has_text])
                )
                lang_indexes[has_text] = best = cost.argmin(axis=0)
                score[has_text] = 1 / np.exp(cost.min(axis=0) - cost).sum(axis=0)
                mean_match[has_text] = (
                    sizes[has_text] / phrase_counts[best, np.arange(len(best))]
                )
            lang_pred = pa.array([*languages, UNDETERMINED]).take(lang_indexes)
            columns = {"lang_pred": lang_pred, "score": score, "mean_match": mean_match}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    text = when(col("text").rlike(LETTER), _normalize_text(col("text"))).otherwise("")
    return docs.select(doc_id(), text.alias("text")).mapInArrow(
        predict_batches,
        "doc_id long, lang_pred string, score double, mean_match double",
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase text, pad it with spaces and collapse each run of non-letters to one space."""
    return regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )


def _build_language_automaton(sample: pa.Table) -> pa.Table:
    automaton = build_automaton(
        "".join(sample.sort_by("rank")["text"].to_pylist()).encode()
    )
    return pa.table(
        {"lang": sample["lang"][:1], "automaton": [pickle.dumps(tuple(automaton))]}
    )


def _cross_parse(texts: pa.Array, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Return phrase counts of shape ``(automata, texts)``. Every text must be non-empty."""
    data, offsets = flatten_bytes(texts)
    block_counts = -(-np.diff(offsets) // BLOCK_BYTES)
    text_ids, block_ids = expand_ranges(np.zeros_like(block_counts), block_counts)
    starts = offsets[text_ids] + block_ids * BLOCK_BYTES
    block_lengths = np.minimum(offsets[text_ids + 1] - starts, BLOCK_BYTES)
    blocks = np.zeros((len(starts), BLOCK_BYTES), np.uint8)
    blocks[np.arange(BLOCK_BYTES) < block_lengths[:, None]] = data
    columns = np.ascontiguousarray(blocks.T)
    phrase_counts = np.array(
        [a.count_phrases(columns, block_ids > 0) for a in automata], np.int64
    )
    # Samples never contain a zero byte, so each padding byte was counted as one phrase.
    phrase_counts -= BLOCK_BYTES - block_lengths
    return np.add.reduceat(phrase_counts, lengths_to_offsets(block_counts)[:-1], axis=1)


register_modules_by_value(__name__)
