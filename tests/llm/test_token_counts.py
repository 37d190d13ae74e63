import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.queries import WORD_PIECES, get_tokenizer_path, word_piece_counts
from ledgerline.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_sentencepiece_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    read_sample_texts,
    write_corpus,
)


def greedy_count(word, vocabulary):
    """Count tokens by greedy longest match. Return 0 if the word cannot be tokenized."""
    start = n_tokens = 0
    while start < len(word):
        prefix, ends = "##" if start else "", range(
            min(len(word), start + 20), start, -1
        )
        start = next(
            (end for end in ends if prefix + word[start:end] in vocabulary), None
        )
        if start is None:
            return 0
        n_tokens += 1
    return n_tokens


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True), max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=12), min_size=5),
)
def test_automaton_counts_match_greedy_tokenizer(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count(word) for word in words] == [
        greedy_count(w, vocabulary) for w in words
    ]


def test_splits_on_punctuation_and_counts_unknown_word_as_one_token(spark):
    vocabulary = ["un", "unb", "##believ", "##eliev", "##able", "!", "a", "##a"]
    docs_df = make_documents_df(spark, ["unbelievable! unknown", "a" * 1_000_000, None])
    counts_df = count_tokens(docs_df, vocabulary)
    expected = [(3, 5, 1), (1, 1_000_000, 0), (0, 0, 0)]
    assert collect_by_doc_id(counts_df, "n_words", "n_tokens", "n_unknown") == expected


def test_report_matches_greedy_tokenizer_with_real_vocabulary(spark, samples, tmp_path):
    vocabulary = set(read_sentencepiece_vocabulary(get_tokenizer_path(WORD_PIECES)))
    assert {"the", "##ing", "7", "##7"} <= vocabulary and "##<s>" not in vocabulary

    def compute_expected(text):
        words = regex.findall(r"[^\s\p{P}\p{S}]+|\S", text or "")
        counts = [greedy_count(word, vocabulary) for word in words]
        return len(words), sum(counts) + counts.count(0), counts.count(0)

    texts = EDGE_CASE_TEXTS + read_sample_texts(samples)
    report_df = word_piece_counts(spark, write_corpus(tmp_path, texts))
    assert collect_by_doc_id(report_df, *report_df.columns[1:]) == [
        compute_expected(text) for text in texts
    ]
