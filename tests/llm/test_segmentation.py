"""Words of a batch are split and numbered in arrays: the same words as a plain search finds."""

import os
import re

import numpy as np
import pandas as pd

from quaywise.llm import segmentation
from quaywise.llm.segmentation import SPACE

WORD = re.compile(f"{SPACE}*[^\\W\\d_]+|{SPACE}*[^{SPACE}\n\\w]+|{SPACE}*[\\d_]+|{SPACE}+|\n", re.DOTALL)


def segmented(texts, samples=2):
    vocabulary = segmentation.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.VOCABULARY))
    return segmentation.segmented(texts, pd.Series(range(len(texts)), dtype="Int64"), vocabulary, samples)


def test_words_equal_those_of_a_plain_search():
    texts = [f"{SPACE}a{SPACE}{SPACE}b1_2{SPACE}...{SPACE}\n\n{SPACE}x²½٣{SPACE}東京é{SPACE}", "a", f"{SPACE}", "\n", "a!a!a"]
    chars = segmentation.code_points("".join(texts)).astype(np.uint64)
    starts = segmentation.word_starts(chars, np.cumsum([0, *map(len, texts[:-1])]))
    lengths = np.diff(starts, append=len(chars))
    words = ["".join(map(chr, chars[a:a + n])) for a, n in zip(starts, lengths, strict=True)]
    assert words == [w for t in texts for w in WORD.findall(t)]
    number, shown = segmentation.numbered_words(chars, starts, lengths)
    assert [words[shown[n]] for n in number] == words and len(shown) == len(set(words))


def test_different_words_with_equal_hashes_stay_apart():
    word = "a"
    for _ in range(11):  # such a word and its mirror image have the same rolling hash, whatever its multiplier
        word += word.translate({97: "b", 98: "a"})
    got = segmented([word, word.translate({97: "b", 98: "a"}), word])
    assert len(got) == 6 and got.restored.all()


def test_texts_without_any_character():
    assert segmented(["", ""])[["sample", "restored"]].values.tolist() == [[1, True], [1, True]]
    assert len(segmented([])) == 0


def test_tasks_with_missing_ids_and_texts_only(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], segmentation.VOCABULARY)
    docs = spark.createDataFrame([(None, None), (2**60 + 1, ""), (None, "a b")], "doc_id bigint, text string")
    got = segmentation.sample_segmentations(docs.repartition(3), model).collect()
    assert sorted((r["doc_id"] or 0, r["sample"], len(r["ids"]) > 0, r["restored"]) for r in got) == [
        (0, 1, False, True), (0, 1, True, True), (0, 2, True, True), (2**60 + 1, 1, False, True)]
