import pickle

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.word_index import NOT_FOUND, WordIndex

WORDS = st.lists(st.text("ab\x00é", max_size=10), max_size=60)


def strings(words) -> pa.Array:
    return pa.array(list(words), pa.string())


@settings(deadline=None)
@given(st.lists(WORDS, max_size=5))
def test_incremental_inserts_and_lookups_match_dict(batches):
    index, word_to_id = WordIndex(), {}
    for words in [*batches, *batches]:
        assert index.find(strings(words)).tolist() == [
            word_to_id.get(word, NOT_FOUND) for word in words
        ]
        new_words = sorted(set(words) - set(word_to_id))
        expected_ids = [
            word_to_id.setdefault(word, len(word_to_id)) for word in new_words
        ]
        assert index.add(strings(new_words)).tolist() == expected_ids
    assert len(index) == len(word_to_id)


def test_resolves_hash_collisions(monkeypatch):
    def hash_to_last_slot(words):
        return np.full(len(words), 2**63 - 1, np.uint64)

    monkeypatch.setattr("plumbline.llm.word_index.hash_strings", hash_to_last_slot)
    index = WordIndex(strings(["one", "", "two"]))
    assert index.find(strings(["two", "three", "", "one"])).tolist() == [
        2,
        NOT_FOUND,
        1,
        0,
    ]


def test_large_index_is_picklable():
    words = strings(map(str, range(200_000)))
    index = pickle.loads(pickle.dumps(WordIndex(words.slice(50_000))))
    assert index.find(words).tolist() == [*[NOT_FOUND] * 50_000, *range(150_000)]
