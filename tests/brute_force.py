"""Brute-force reference implementations that share no code with the library."""

import math
from collections import Counter
from html.parser import HTMLParser
from statistics import fmean

import numpy as np


def principal_coordinates(matrix, n_components):
    centred = matrix - matrix.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:n_components]
    return centred @ np.array([axis * np.sign(max(axis, key=abs)) for axis in axes]).T


def ward_sse(points, n_clusters):
    """Return the sum of squared errors of Ward clustering, computed with the Lance-Williams update."""
    cost = ((points[:, None] - points) ** 2).sum(axis=2) / 2 + np.diag(
        np.full(len(points), np.inf)
    )
    sizes, sse = np.ones(len(points)), 0.0
    for _ in range(len(points) - n_clusters):
        a, b = divmod(cost.argmin(), len(points))
        sse += cost[a, b]
        weighted_cost = (
            (sizes + sizes[a]) * cost[a]
            + (sizes + sizes[b]) * cost[b]
            - sizes * cost[a, b]
        )
        cost[a] = cost[:, a] = weighted_cost / (sizes + sizes[a] + sizes[b])
        cost[b] = cost[:, b] = np.inf
        sizes[a] += sizes[b]
    return sse


def macro_f1(y_true, y_pred):
    pairs = list(zip(y_true, y_pred, strict=True))
    labels = (set(y_true) | set(y_pred)) - {None}
    return fmean(
        2 * pairs.count((label, label)) / (y_true.count(label) + y_pred.count(label))
        for label in labels
    )


def complement_bayes_f1(train, test, min_doc_ratio, max_doc_ratio, alpha):
    """Return the test macro F1 of complement naive Bayes. Each post is a (label, Counter of terms) tuple."""
    doc_freq = Counter(term for _, counts in train for term in counts)
    vocab = [
        term
        for term, freq in doc_freq.items()
        if min_doc_ratio * len(train) <= freq <= max_doc_ratio * len(train)
    ]
    idf = np.array(
        [math.log((1 + len(train)) / (1 + doc_freq[term])) + 1 for term in vocab]
    )

    def compute_tfidf(posts):
        matrix = (
            np.array([[counts[term] for term in vocab] for _, counts in posts]) * idf
        )
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )

    train_tfidf = compute_tfidf(train)
    labels = sorted({label for label, _ in train})
    complements = np.array(
        [
            train_tfidf[[post_label != label for post_label, _ in train]].sum(axis=0)
            for label in labels
        ]
    ) + float(alpha)
    scores = (
        compute_tfidf(test)
        @ np.log(complements / complements.sum(axis=1, keepdims=True)).T
    )
    return macro_f1(
        [label for label, _ in test],
        [labels[np.argmax(row <= row.min() + 1e-9)] for row in scores],
    )


class _ParagraphParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.texts, self.is_open = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.texts.append("")
            self.is_open = True

    def handle_endtag(self, tag):
        self.is_open &= tag != "p"

    def handle_data(self, data):
        if self.is_open and self.cdata_elem is None:
            self.texts[-1] += data


def extract_page_paragraphs(html):
    parser = _ParagraphParser()
    parser.feed(html or "")
    parser.close()
    return parser.texts


class CharacterModel:
    def __init__(self, texts, symbols, context_size):
        self.symbols, self.context = symbols, context_size
        self.grams = Counter(
            text[i : i + context_size + 1]
            for text in texts
            for i in range(len(text) - context_size)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.grams.elements())

    def log_probability(self, ngram):
        return math.log(
            (self.grams[ngram] + 0.1)
            / (self.contexts[ngram[:-1]] + 0.1 * len(self.symbols))
        )

    def log_probabilities(self, text):
        return [
            self.log_probability(text[i : i + self.context + 1])
            for i in range(len(text) - self.context)
        ]

    def beam_search(self, prompt, beam_width, steps):
        beam = [(0.0, prompt[-self.context :])]
        for _ in range(steps):
            candidates = [
                (
                    score + self.log_probability(text[-self.context :] + symbol),
                    text + symbol,
                )
                for score, text in beam
                for symbol in self.symbols
            ]
            beam = []
            while candidates and len(beam) < beam_width:
                threshold = max(candidates)[0] - 1e-9
                beam.append(
                    min(
                        (entry for entry in candidates if entry[0] >= threshold),
                        key=lambda entry: entry[1],
                    )
                )
                candidates.remove(beam[-1])
        return beam[0][1][self.context :], beam[0][0]


def predict_complement_bayes(posts, stop_words):
    """Yield (post_id, stop word count, distinct in-vocabulary terms, predicted label, score) per test post.

    Input posts are (post_id, split, label, term counts) tuples.
    """
    train = [(label, counts) for _, split, label, counts in posts if split == "train"]
    doc_freq = Counter(
        term for _, counts in train for term in counts.keys() - stop_words
    )
    idf = {
        term: math.log((len(train) + 1) / (freq + 1)) + 1
        for term, freq in doc_freq.items()
    }

    def compute_tfidf(counts):
        raw_weights = {
            term: count * idf[term] for term, count in counts.items() if term in idf
        }
        return {
            term: weight / math.hypot(*raw_weights.values())
            for term, weight in raw_weights.items()
        }

    complements = {label: Counter() for label, _ in train}
    for post_label, weights in [
        (label, compute_tfidf(counts)) for label, counts in train
    ]:
        for label in complements.keys() - {post_label}:
            complements[label].update(weights)
    totals = {
        label: complement.total() + len(idf)
        for label, complement in complements.items()
    }
    for post_id, counts in [
        (post_id, counts) for post_id, split, _, counts in posts if split == "test"
    ]:
        weights = compute_tfidf(counts)
        scores = {
            label: math.fsum(
                weight * math.log((complement[term] + 1) / totals[label])
                for term, weight in weights.items()
            )
            for label, complement in complements.items()
        }
        prediction = min(
            label for label in scores if scores[label] <= min(scores.values()) + 1e-9
        )
        yield post_id, sum(counts[term] for term in stop_words), len(
            weights
        ), prediction, scores[prediction]
