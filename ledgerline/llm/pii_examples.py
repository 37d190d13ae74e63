"""Synthetic training data for the entity tagger, for corpora without entity annotations.

All names and identifiers are random letters and digits. The tagger uses only cues, token shapes and
repetition as features, so a model trained on this data generalises to real text.
"""

import random
from string import ascii_uppercase, digits

from ledgerline.llm.pii_entities import CUES, LINK_WORDS
from ledgerline.llm.pii_patterns import Span

# Prefix templates for each entity kind, followed by non-entity uses of the same cues.
_CUE_TEMPLATES = {
    "name": (
        "{abbreviated_title}. ",
        "{abbreviated_title} ",
        "{title} ",
        "{greeting} ",
        "{greeting}, ",
        "{greeting},\n",
        "{greeting} {abbreviated_title}. ",
        "{name_cue}: ",
        "{name_cue} ",
        "{name_cue} {link} ",
    ),
    "identifier": (
        "{identifier_cue} ",
        "{identifier_cue}: ",
        "{identifier_cue} {link} ",
        "{identifier_cue} {link}. ",
        "{identifier_cue} {link}: ",
        "{identifier_cue} {link} {link} ",
    ),
}
_SENTENCE_ENDS = ("{title}", "{greeting}", "{name_cue}", "{identifier_cue}", "{link}")
_SEPARATORS = (" ", " ", " ", ", ", ". ", ". ", ".\n", "\n", ": ", "! ", " (")


def generate_examples(count: int, seed: int = 0) -> tuple[list[str], list[list[Span]]]:
    """Generate `count` texts along with their name and identifier spans."""
    generators = [
        _ExampleGenerator(random.Random(f"{seed}-{index}")) for index in range(count)
    ]
    return [generator.text for generator in generators], [
        generator.spans for generator in generators
    ]


class _ExampleGenerator:
    """Generates one annotated text.

    Entities and hard negatives recur in the same contexts, so only cues distinguish them.
    """

    def __init__(self, rng: random.Random):
        self._chance, self.text, self.spans = rng, "", []
        mentions = []
        for kind, generate_value in (("name", self._name), ("identifier", self._code)):
            for is_entity in (True, False, False):
                value = generate_value()
                prefix = self._fill(_CUE_TEMPLATES[kind]) if is_entity else ""
                label = kind if is_entity else None
                mentions.append((prefix, value, label))
                mentions += [
                    ("", self._variant(value), label) for _ in range(rng.randrange(4))
                ]
        sentence_end = self._fill(_SENTENCE_ENDS) + rng.choice((". ", ".\n", "! "))
        mentions.append((sentence_end, self._name(), None))
        mentions.append((self._fill(_CUE_TEMPLATES["name"]), self._code(), None))
        mentions.append((self._fill(_CUE_TEMPLATES["identifier"]), self._name(), None))
        rng.shuffle(mentions)
        for prefix, value, label in mentions:
            self._write(prefix, value, label)

    def _write(self, prefix: str, value: str, label: str | None) -> None:
        self.text += prefix
        if label:
            self.spans.append(Span(label, len(self.text), len(self.text) + len(value)))
        sep_before, sep_after = self._chance.choices(_SEPARATORS, k=2)
        filler = " ".join(self._word() for _ in range(self._chance.randint(1, 3)))
        self.text += value + sep_before + filler + sep_after

    def _fill(self, templates: tuple[str, ...]) -> str:
        cue_words = {name: self._chance.choice(words) for name, words in CUES.items()}
        return self._chance.choice(templates).format(
            link=self._chance.choice(LINK_WORDS), **cue_words
        )

    def _word(self) -> str:
        choice = self._chance.choice
        return "".join(choice("bdfgklmprstvz") + choice("aeiou") for _ in range(3))

    def _name(self) -> str:
        return " ".join(
            self._word().title() for _ in range(self._chance.choice((1, 2, 2, 3)))
        )

    def _code(self) -> str:
        groups = ("".join(self._chance.choices(digits, k=size)) for size in (3, 2, 4))
        return self._chance.choice(["", *ascii_uppercase[:2]]) + "-".join(groups)

    def _variant(self, value: str) -> str:
        part = self._chance.choice([value, *value.split()])
        return self._chance.choice([part, part, part.upper(), part.replace("-", "")])
