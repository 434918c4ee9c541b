"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts and kept in a trie. A Levenshtein
automaton runs over the trie, so one pass over a word finds every term within
one edit. What stands around a term then tells abuse from quotation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.rows import labelled_sample

WORD = re.compile(r"[^\W_]+")
#: Words that report speech rather than utter it; they matter only near a term.
REPORTING = frozenset("said says called calls quoted quote wrote word words term terms insult slur dit appelle sagte nannte dijo llama".split())
#: Opening quotation marks and what closes them.
QUOTES = {'"': '"', "“": "”", "«": "»", "„": "“", "‘": "’"}
CONTEXT, QUOTED = 80, 0.25
#: Terms shorter than this must be spelled right.
FUZZY_LENGTH = 5
#: About so many documents of each label are learned from.
PER_LABEL = 1500


class TermAutomaton:
    """Finds the lexicon term of a word, with at most one edit.

    A term ending in ``*`` is a stem and matches any ending; the ``*`` is a trie node
    of its own, so that a word and its stem can both be terms. States are sets of
    trie nodes with the edits spent on them; they are built as words ask for them.
    """

    def __init__(self, terms: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self.states: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.ends: list[tuple[str, int] | None] = []
        self.moves: dict[tuple[int, str], int] = {}
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """Number of a state, with the terms that end in it; a letter of the trie may be skipped for one edit."""
        reached = reached | {(child, int(letter != "*")) for node, edits in reached if not edits for letter, child in self.children[node].items()}
        state = frozenset(reached)
        if state not in self.numbers:
            found = [(edits, term.endswith("*"), term) for node, edits in state if (term := self.term[node])]
            best = min((f for f in found if not f[0] or (len(f[2]) >= FUZZY_LENGTH and not f[1])), default=None)
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.ends.append((best[2], best[0]) if best else None)
        return self.numbers[state]

    def _move(self, number: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[number]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self.children[node].values()}
            if not edits and (self.term[node] or "").endswith("*"):
                reached.add((node, 0))  # a stem goes on with any letter
        self.moves[number, letter] = to = self._state(reached) if reached else -1
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its edits, or None."""
        state = self.start
        for letter in word:
            to = self.moves.get((state, letter))
            state = self._move(state, letter) if to is None else to
            if state < 0:
                return None
        return self.ends[state]


def _stems(words: set[str]) -> set[str]:
    return {w[:k] + "*" for w in words for k in range(4, min(len(w), 10))}


def learn_terms(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Words, and stems with ``*``, that mark toxic texts, with the logarithm of how much likelier they are there.

    A word stays beside its stem, because only whole words are found misspelled. A stem is as
    long as the forms of its words allow; misspellings of a term do not shorten it.
    """
    seen, total = {0: Counter(), 1: Counter()}, Counter(toxic)
    words = [set(WORD.findall(text.lower())) for text in texts]
    for found, label in zip(words, toxic, strict=True):
        seen[label].update(found | _stems(found))
    strength, share = {}, total[1] / len(toxic)
    for term, count in seen[1].items():
        clean = seen[0][term]
        ratio = (count + 0.5) / (total[1] + 1) * (total[0] + 1) / (clean + 0.5)
        # Chernoff bound on the chance that a term's texts fall this way, against as many terms as were tried.
        own = count / (count + clean)
        surprise = count * np.log(own / share) + (clean * np.log((1 - own) / (1 - share)) if clean else 0)
        if ratio >= 5 and surprise > np.log(len(seen[1])) + 1:
            strength[term] = float(np.log(ratio))
    chosen = {term: s for term, s in strength.items() if not term.endswith("*")}
    spelled = TermAutomaton(chosen)
    # An edit of the last letter is taken for another form of the word.
    slips = {w for w in seen[1] if w[-1] != "*" and (m := spelled.match(w)) and m[1] and w[-1] == m[0][-1]}
    forms = Counter({term: seen[1][term] for term in chosen})
    for found, label in zip(words, toxic, strict=True):
        if label:
            forms.update(_stems(found - slips))
    for stem in sorted(strength.keys() - chosen.keys(), key=lambda t: (len(t), t)):
        letters = stem[:-1]
        longer = any(t != stem and t.startswith(letters) and forms[t] == forms[stem] for t in strength)
        covered = any(letters[:k] + "*" in chosen for k in range(4, len(letters)))
        if forms[stem] and not covered and not longer:
            # The stem has seen more texts than each of its words, so its strength holds for them too.
            chosen |= {term: strength[stem] for term in [stem, *chosen] if term.startswith(letters)}
    return chosen


@dataclass
class ToxicityModel:
    """Lexicon, words that only look like misspellings, and logistic weights."""

    terms: dict[str, float]
    harmless: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([-2.0, 1.0, 0.5]))

    def __post_init__(self) -> None:
        self.automaton, self.cache = TermAutomaton(self.terms), {}

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "harmless": self.harmless, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def match(self, word: str) -> tuple[str, int] | None:
        if word not in self.cache:
            if len(self.cache) > 200_000:
                self.cache.clear()
            found = self.automaton.match(word)
            self.cache[word] = None if found and found[1] and word in self.harmless else found
        return self.cache[word]

    def evidence(self, text: str) -> tuple[float, float]:
        """Strength of well-spelled and of misspelled terms, less where a term is quoted."""
        text = text.lower()
        hits = {w: m for w in set(WORD.findall(text)) if (m := self.match(w))}
        if not hits:
            return 0.0, 0.0
        best: dict[tuple[str, bool], float] = {}  # by word, so that repeating one adds nothing
        for place in WORD.finditer(text):
            if found := hits.get(place.group()):
                key = place.group(), found[1] > 0
                best[key] = max(best.get(key, 0.0), self.terms[found[0]] * context_weight(text, *place.span()))
        exact, fuzzy = (sum(v for (_, edited), v in best.items() if edited == kind) for kind in (False, True))
        return exact, fuzzy

    def score(self, text: str) -> float:
        exact, fuzzy = self.evidence(text)
        return float(1 / (1 + np.exp(-np.clip(self.weights @ [1.0, exact, fuzzy], -30, 30))))


def context_weight(text: str, start: int, stop: int) -> float:
    """1 for a term that is used, less for one inside quotation marks or beside a reporting word."""
    before, after = text[max(0, start - CONTEXT) : start], text[stop : stop + CONTEXT]
    for mark, closing in QUOTES.items():
        inside = before.count(mark) % 2 if mark == closing else before.rfind(mark) > before.rfind(closing)
        if inside and closing in after:
            return QUOTED
    near = WORD.findall(before)[-3:] + WORD.findall(after)[:3]
    return 0.5 if REPORTING.intersection(near) else 1.0


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Learn the lexicon and how much its evidence says.

    Toxic texts are also shown with every term misspelled, which teaches what a
    misspelled term is worth against words of clean texts that look like one.
    """
    model = ToxicityModel(learn_terms(texts, toxic))
    alike = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic, strict=True):
        alike[label].update(w for w in set(WORD.findall(text.lower())) if (m := model.match(w)) and m[1])
    # A clean text is to be judged as if new, so words that only it holds still look misspelled.
    model.harmless, model.cache = frozenset(w for w, count in alike[0].items() if count > 1), {}
    rows, labels = [], []
    for text, label in zip(texts, toxic, strict=True):
        rows.append(model.evidence(text))
        labels.append(label)
        if label:
            rows.append(model.evidence(WORD.sub(lambda m: _misspelled(m.group(), model), text.lower())))
            labels.append(label)
    x, y = np.column_stack([np.ones(len(rows)), np.minimum(np.array(rows).reshape(-1, 2), 10)]), np.array(labels, float)
    weights = np.zeros(3)
    for _ in range(30):  # Newton steps of a ridge-regularized logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    model.weights, model.harmless, model.cache = weights, frozenset(alike[0]), {}
    return model


def _misspelled(word: str, model: ToxicityModel) -> str:
    found = model.match(word)
    return word[:2] + word[3:] if found and not found[1] and len(word) >= FUZZY_LENGTH and not found[0].endswith("*") else word


def fit_toxicity(labelled: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic", per_label: int = PER_LABEL) -> ToxicityModel:
    """Train on about ``per_label`` documents of each label; without both labels every score is that of a clean text."""
    sample = labelled_sample(labelled.select(id, text, toxic).where(F.col(text).isNotNull()), id, toxic, per_label).toPandas()
    sample = sample.sort_values([id, text])
    return train(sample[text].tolist(), sample[toxic].astype(int).tolist()) if sample[toxic].nunique() == 2 else ToxicityModel({})


def toxicity(model: ToxicityModel, text: str | Column) -> Column:
    """Score column from 0 to 1 over whole texts; null and empty texts have the score of a text without terms."""

    @F.arrow_udf("double")
    def score(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            yield pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return score(text)
