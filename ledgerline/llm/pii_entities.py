"""Context-based tagging of names and personal identifiers.

Each candidate token is a node in a skip-chain conditional random field (CRF); all other tokens are
fixed context. A cue such as `Dr.` or `passport` labels one mention, and skip edges propagate that
label to uncued mentions anywhere in the document, regardless of case or hyphenation.
The tagger favours recall over precision: a capitalised word adjacent to a name is treated as part
of the name, unless it is a common sentence opener.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm import skip_chain
from ledgerline.llm.batches import (
    TextBatch,
    Tokens,
    factorize_rows,
    sizes_to_offsets,
    is_repeat_occurrence,
)
from ledgerline.llm.learning import Weights
from ledgerline.llm.pii_patterns import PREFILTER_PATTERN, Span, find_patterns

ENTITY_KINDS = ("name", "identifier")

# Cue words that precede an entity in English, German, French and Spanish.
CUES = {
    "abbreviated_title": "mr mrs ms dr prof mme mlle sr sra srta".split(),
    "title": "miss sir doctor professor herr frau monsieur madame señor señora".split(),
    "greeting": "dear hello regards sincerely lieber liebe bonjour estimado estimada".split(),
    "name_cue": "name author patient customer signed nom appelle heiße nombre llamo".split(),
    "identifier_cue": "passport ssn account iban id konto ausweis passeport pasaporte dni".split(),
}
# Words that may appear between a cue and its entity.
LINK_WORDS = "is ist est es by number no nr nummer numéro número".split()
# Common words in the same languages that are capitalised only because they start a sentence.
SENTENCE_OPENERS = (
    "after also and as ask at because before but call even for from however if in later meanwhile"
    " now on only since so thanks that the then this to today tomorrow when while with yesterday"
    " aber als auch bei dann das der die doch für gestern heute mit nach und weil wenn"
    " alors avec chez comme demain donc et hier mais pour puis quand selon"
    " ayer como con cuando entonces hoy luego para pero según también"
).split()

# Token shape patterns. A token that is not a cue or link word gets the first shape it matches.
_ENTITY_SHAPES = {
    "initial": r"\p{Lu}",
    "capitals": r"\p{Lu}[\p{Lu}\p{M}-]+",
    "capitalised": r"\p{Lu}[\p{L}\p{M}-]+",
    "code": r"[A-Za-z0-9-]*[0-9]-?[0-9]-?[0-9]-?[0-9][A-Za-z0-9-]+",
}
_OTHER_SHAPES = {
    "period": r"\.",
    "comma": ",",
    "colon": "[:#=]",
    "line_break": r"\n",
    "word": r"[\p{L}\p{N}].*",
    "other": "(?s).*",
}
_CLASSES = (*_ENTITY_SHAPES, *CUES, "link", *_OTHER_SHAPES)

# Each feature combines the token classes at these offsets from a node.
_FEATURE_TEMPLATES = ((0,), (-1,), (0, -1), (-1, -2), (0, -1, -2), (-1, -2, -3), (0, 1))
# A final binary feature distinguishes the first mention of a token from its repeats.
_FEATURE_OFFSETS = sizes_to_offsets(
    [len(_CLASSES) ** len(template) for template in _FEATURE_TEMPLATES] + [2]
)


def fit_entity_model(texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> Weights:
    """Train the CRF on fully annotated texts, ignoring span kinds outside `ENTITY_KINDS`."""
    batch = TextBatch(pa.array(texts, pa.string()))
    mentions = _Mentions(batch, _find_pattern_spans(batch))
    labels = np.zeros(len(batch.points), int)
    for offset, doc_spans in zip(batch.bounds, spans):
        for kind, start, end in doc_spans:
            if kind in ENTITY_KINDS:
                labels[offset + start : offset + end] = 1 + ENTITY_KINDS.index(kind)
    n_labels = 1 + len(ENTITY_KINDS)
    return skip_chain.fit(
        mentions.graph, labels[mentions.starts], n_labels, _get_weight_upper_bounds()
    )


def find_spans(batch: TextBatch, model: Weights) -> list[list[Span]]:
    """Return each text's pattern spans followed by its entity spans, ordered by kind and start."""
    spans_by_doc = _find_pattern_spans(batch)
    mentions = _Mentions(batch, spans_by_doc)
    labels = skip_chain.compute_marginals(mentions.graph, model)[0].argmax(axis=0)
    continues_span = mentions.follows_node & (labels == np.roll(labels, 1))
    for label, kind in enumerate(ENTITY_KINDS, 1):
        first_nodes = np.flatnonzero((labels == label) & ~continues_span)
        last_nodes = np.flatnonzero((labels == label) & ~np.roll(continues_span, -1))
        doc_indices = mentions.docs[first_nodes]
        starts, ends = (
            mentions.starts[first_nodes],
            mentions.ends[last_nodes],
        ) - batch.bounds[doc_indices]
        for doc_index, start, end in zip(doc_indices, starts.tolist(), ends.tolist()):
            spans_by_doc[doc_index].append(Span(kind, start, end))
    return spans_by_doc


class _Mentions:
    """Candidate entity tokens outside `excluded_spans`, represented as nodes of a CRF `graph`."""

    def __init__(self, batch: TextBatch, excluded_spans: list[list[Span]]):
        tokens = batch.tokens(r"[\p{L}\p{M}\p{N}-]", singly=r"[\S\n]")
        lowercase_vocab = pc.utf8_lower(tokens.vocabulary)
        classes = _classify_tokens(tokens.vocabulary, lowercase_vocab)[tokens.ids]
        for offset, spans in zip(batch.bounds, excluded_spans):
            for _, start, end in spans:
                start_token = np.searchsorted(tokens.ends, offset + start, "right")
                end_token = np.searchsorted(tokens.starts, offset + end)
                classes[start_token:end_token] = _CLASSES.index("other")

        classes[_find_sentence_openers(tokens, lowercase_vocab, classes)] = (
            _CLASSES.index("word")
        )
        nodes = np.flatnonzero(classes < len(_ENTITY_SHAPES))
        self.starts = tokens.starts[nodes]
        self.ends = tokens.ends[nodes]
        self.docs = tokens.docs[nodes]
        # Every text ends with a newline, so adjacent nodes never cross a document boundary.
        self.follows_node = np.diff(nodes, prepend=-2) == 1
        chain_targets = np.flatnonzero(self.follows_node)

        # Link each repeat to the first mention, which connects the group with one edge per repeat.
        normalized_ids = (
            pc.replace_substring(lowercase_vocab, "-", "")
            .dictionary_encode()
            .indices.to_numpy()
        )
        groups = factorize_rows(self.docs, normalized_ids[tokens.ids[nodes]])
        is_repeat = is_repeat_occurrence(groups)
        first_mentions = np.flatnonzero(~is_repeat)
        is_repeat &= classes[nodes] != _CLASSES.index("initial")
        skip_targets = np.flatnonzero(is_repeat)
        skip_sources = first_mentions[groups[skip_targets]]

        context = {
            shift: _class_at(tokens, classes, nodes, shift)
            for shift in set().union(*_FEATURE_TEMPLATES)
        }
        feature_values = [
            np.ravel_multi_index(
                [context[shift] for shift in template], [len(_CLASSES)] * len(template)
            )
            for template in _FEATURE_TEMPLATES
        ]
        self.graph = skip_chain.Graph(
            features=np.array([*feature_values, is_repeat])
            + _FEATURE_OFFSETS[:-1, None],
            ends=np.hstack(
                [[chain_targets - 1, chain_targets], [skip_sources, skip_targets]]
            ),
            kinds=np.repeat(
                [skip_chain.CHAIN, skip_chain.SKIP],
                [len(chain_targets), len(skip_targets)],
            ),
        )


def _class_at(
    tokens: Tokens, classes: np.ndarray, positions: np.ndarray, offset: int
) -> np.ndarray:
    """Return the token classes at `positions + offset`, or `line_break` outside the document."""
    indices = positions + offset
    in_same_doc = (indices >= 0) & (
        tokens.docs.take(indices, mode="clip") == tokens.docs[positions]
    )
    return np.where(
        in_same_doc, classes.take(indices, mode="clip"), _CLASSES.index("line_break")
    )


def _find_sentence_openers(
    tokens: Tokens, lowercase_vocab: pa.Array, classes: np.ndarray
) -> np.ndarray:
    """Return the indices of `SENTENCE_OPENERS` tokens that start a sentence.

    Matches up to three tokens after a cue or an initial, as in `Mr. So`, are excluded.
    """
    is_opener = pc.is_in(
        lowercase_vocab, pa.array(SENTENCE_OPENERS, lowercase_vocab.type)
    ).to_numpy(zero_copy_only=False)
    candidates = np.flatnonzero((classes < len(_ENTITY_SHAPES)) & is_opener[tokens.ids])
    prev_classes = np.array(
        [_class_at(tokens, classes, candidates, offset) for offset in (-1, -2, -3)]
    )
    starts_sentence = np.isin(_CLASSES, ["period", "line_break", "other"])[
        prev_classes[0]
    ]
    follows_cue = np.isin(_CLASSES, [*CUES, "initial"])[prev_classes].any(axis=0)
    return candidates[starts_sentence & ~follows_cue]


def _find_pattern_spans(batch: TextBatch) -> list[list[Span]]:
    prefilter_counts = batch.count(
        PREFILTER_PATTERN, batch.bounds[:-1], batch.bounds[1:]
    )
    return [
        find_patterns(text) if count else []
        for text, count in zip(batch.strings, prefilter_counts)
    ]


def _classify_tokens(vocabulary: pa.Array, lowercase_vocab: pa.Array) -> np.ndarray:
    """Return each token's index in `_CLASSES`. Shape patterns run only on unclassified tokens."""
    classes = np.full(len(vocabulary), -1)
    for name, words in (CUES | {"link": LINK_WORDS}).items():
        in_word_list = pc.is_in(lowercase_vocab, pa.array(words, lowercase_vocab.type))
        classes[in_word_list.to_numpy(zero_copy_only=False)] = _CLASSES.index(name)
    for name, shape in (_ENTITY_SHAPES | _OTHER_SHAPES).items():
        unclassified = np.flatnonzero(classes < 0)
        matches_shape = pc.match_substring_regex(
            vocabulary.take(unclassified), f"^(?:{shape})$"
        )
        classes[unclassified[matches_shape.to_numpy(zero_copy_only=False)]] = (
            _CLASSES.index(name)
        )
    return classes


def _get_weight_upper_bounds() -> np.ndarray:
    """Return bounds that allow positive weights only for features with a cue before the node.

    This prevents the model from predicting entities that no cue supports.
    """
    is_cue = np.isin(_CLASSES, list(CUES))
    has_preceding_cue = [
        is_cue[np.indices([len(_CLASSES)] * len(template))[np.less(template, 0)]]
        .any(axis=0)
        .ravel()
        for template in _FEATURE_TEMPLATES
    ]
    return np.where(np.concatenate([*has_preceding_cue, [False, False]]), np.inf, -1e-3)
