"""BPE encoding and decoding of a corpus using a lexicon of its most frequent words.

Spark counts words across the corpus. The most frequent ones are BPE-encoded once and compiled
into a transducer (:mod:`lexicon`), which every executor fetches and memory-maps. All other
words are encoded on the fly, so the token ids never depend on the lexicon's contents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.llm.batches import select_id_and_text, id_field, map_chunks
from wattcurve.llm.byte_pairs import SHORT_WORD_BYTES, Vocabulary, PreTokenizer
from wattcurve.llm.lexicon import Lexicon, compile_lexicon
from wattcurve.session import new_shared_path, materialize
from wattcurve.sources import filesystem

# Number of partial counts a task buffers before aggregating and emitting them.
_COUNT_BATCH_SIZE = 1 << 20


def word_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count occurrences of each ``word`` (as bytes) that is short enough for a lexicon."""

    def sum_counts(tables: list[pa.Table]) -> list:
        sums = pa.concat_tables(tables).group_by("values", use_threads=False)
        sums = sums.aggregate([("counts", "sum")])
        return [sums[name].combine_chunks() for name in ("values", "counts_sum")]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pre_tokenizer = PreTokenizer(vocabulary)
        partial_counts = []
        for batch in batches:
            words = pre_tokenizer(batch["text"])[0].cast(pa.binary())
            partial_counts.append(pa.Table.from_struct_array(words.value_counts()))
            if sum(map(len, partial_counts)) >= _COUNT_BATCH_SIZE:
                yield sum_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield sum_counts(partial_counts)

    return (
        map_chunks(
            select_id_and_text(documents).select("text"),
            count_words,
            "word binary, count long",
        )
        .filter(F.length("word") <= SHORT_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Array:
    """Return the words above the lowest count threshold that selects at most ``limit`` words.

    The threshold comes from a histogram of the counts, which stays small even when each task's
    top words would be too many to collect and sort in one place.
    """
    counts_df = materialize(counts_df, "word-counts")
    histogram = counts_df.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    top_words_df = counts_df.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    )
    return top_words_df.select("word").toArrow()["word"].combine_chunks()


@dataclass(frozen=True)
class CorpusTokenizer:
    """A BPE vocabulary and its compiled lexicon, stored at a path that all executors can read."""

    vocabulary: Vocabulary
    lexicon_path: str

    @classmethod
    def compiled_for(
        cls, documents: DataFrame, tokenizer_path: str, lexicon_words: int = 65_536
    ) -> CorpusTokenizer:
        """Compile up to ``lexicon_words`` most frequent words into a lexicon in shared storage."""
        vocabulary = Vocabulary(tokenizer_path)
        words = _most_frequent_words(word_counts(documents, vocabulary), lexicon_words)
        token_ids = map(tuple, vocabulary.merge(words).to_pylist())
        path = new_shared_path(documents.sparkSession, "lexicon")
        lexicon_bytes = compile_lexicon(
            dict(zip(words.to_pylist(), token_ids, strict=True))
        )
        filesystem.write_bytes(documents.sparkSession, path, lexicon_bytes)
        return cls(vocabulary, path)

    def encode(self, documents: DataFrame, round_trip: bool = False) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` per row, plus ``decoded`` if ``round_trip`` is set.

        The ids match those of the ``tokenizers`` library. No special tokens are added, but any that
        appear in the text are recognized. Null and empty texts have no ids, texts are never
        truncated, and duplicate rows get the same result. Other columns are ignored, and an
        empty input gives an empty result.
        """
        documents.sparkSession.sparkContext.addFile(self.lexicon_path)
        vocabulary = self.vocabulary
        file_name = self.lexicon_path.rpartition("/")[2]

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            pre_tokenizer = PreTokenizer(vocabulary)
            lexicon = Lexicon(SparkFiles.get(file_name))
            for batch in batches:
                token_ids = _encode_words(
                    *pre_tokenizer(batch["text"]), lexicon, vocabulary
                )
                yield [
                    batch["doc_id"],
                    token_ids,
                    *([vocabulary.decode(token_ids)] if round_trip else []),
                ]

        output_fields = "token_ids array<int>" + (
            ", decoded string" if round_trip else ""
        )
        return map_chunks(
            select_id_and_text(documents),
            encode_batches,
            f"{id_field(documents)}, {output_fields}",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

        Null lists count as empty. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        vocabulary = self.vocabulary

        def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                yield [batch["doc_id"], vocabulary.decode(batch["token_ids"])]

        tokens_df = encoded_df.select("doc_id", "token_ids")
        return map_chunks(
            tokens_df,
            decode_batches,
            f"{id_field(tokens_df)}, text string",
            bulky="token_ids",
        )


def _encode_words(
    words: pa.Array, text_offsets: np.ndarray, lexicon: Lexicon, vocabulary: Vocabulary
) -> pa.ListArray:
    dict_encoded = words.dictionary_encode()
    lexicon_ids = lexicon.look_up(dict_encoded.dictionary)
    missing_indices = np.flatnonzero(pc.list_value_length(lexicon_ids).to_numpy() == 0)
    fallback_ids = vocabulary.merge(dict_encoded.dictionary.take(missing_indices))

    take_indices = np.arange(len(lexicon_ids))
    take_indices[missing_indices] = len(lexicon_ids) + np.arange(len(missing_indices))
    token_ids = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
        take_indices[dict_encoded.indices.to_numpy()]
    )
    return pa.ListArray.from_arrays(
        token_ids.offsets.to_numpy()[text_offsets], token_ids.values
    )
