"""Main text of web pages.

Gradient-boosted trees judge every block element of a page by the size and
density of its subtree, its place among its siblings and the words in its
attributes.  The judgements are then made consistent from the top of the page
down, and the text of what is kept is the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.page_tree import FEATURES, HIDDEN, MARKED_MAIN, chosen_text, node_features, parse_page
from ebbtide.llm.tables import read_table, text_udf

#: Pages laid out to learn from; their number doesn't depend on the input.
TRAINING_PAGES = 500
TREES, TREE_DEPTH = 10, 4

#: What surrounds the main text in the training layouts: elements or names,
#: and how its content is built.
AROUND = (
    (("header", "site-header", "masthead", "top-bar"), "links line"),
    (("nav", "menu", "main-menu", "navbar", "breadcrumbs"), "links"),
    (("ad", "ads", "advert-box", "sponsored", "promo", "banner"), "line"),
    (("cookie-notice", "notice", "gdpr-consent", "popup"), "line links"),
    (("form", "search-form", "newsletter", "login-form", "subscribe"), "line inputs"),
    (("aside", "sidebar", "widget", "related-posts", "popular"), "lines links"),
    (("share", "social", "tags", "pagination"), "links"),
    (("comments", "comment-list", "replies", "respond"), "comments"),
    (("footer", "site-footer", "copyright"), "line links"),
)
MAIN_NAMES = ("article", "main", "content", "post-body", "entry-content", "story", "article-text", "blog-post", "", "", "")
PLAIN_NAMES = ("", "wrap", "container", "row", "col-8", "inner", "page", "box")


class PageWriter:
    """Lays out pages whose main text is known; ``data-main`` marks it."""

    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)

    def one_of(self, choices):
        return choices[self.random.integers(len(choices))]

    def words(self, least: int, most: int) -> str:
        count = int(self.random.integers(least, most + 1))
        lengths = self.random.integers(1, 10, count)
        stops = np.where(self.random.random(count) < 0.12, ".", "")
        return " ".join("x" * n + s for n, s in zip(lengths, stops, strict=True))

    def element(self, name: str, inside: str, main: int) -> str:
        semantic = name in ("header", "nav", "aside", "footer", "form", "article", "main")
        if semantic and self.random.random() < 0.6:
            return f'<{name} data-main="{main}">{inside}</{name}>'
        attribute = self.one_of(("class", "id"))
        named = f' {attribute}="{name}"' if name else ""
        tag = self.one_of(("div", "div", "div", "section"))
        return f'<{tag}{named} data-main="{main}">{inside}</{tag}>'

    def around(self, kind) -> str:
        names, shape = kind
        parts = []
        for part in shape.split():
            if part == "links":
                items = [f'<a href="#">{self.words(1, 4)}</a>' for _ in range(self.random.integers(2, 12))]
                listed = "".join(f"<li>{i}</li>" for i in items)
                parts.append(self.one_of((f"<ul>{listed}</ul>", " ".join(items))))
            elif part == "inputs":
                parts.append("<label>x</label><input><input><button>xx</button>")
            elif part == "comments":
                for _ in range(self.random.integers(1, 8)):
                    inside = f"<p>{self.words(3, 90)}</p>"
                    parts.append(self.one_of((f'<div class="comment">{inside}</div>', f"<li>{inside}</li>", inside)))
            else:
                for _ in range(1 if part == "line" else self.random.integers(1, 5)):
                    line = self.words(2, 40)
                    parts.append(self.one_of((line, f"<p>{line}</p>", f"<h3>{line}</h3>")))
        return self.element(self.one_of(names), "".join(parts), 0)

    def main(self) -> str:
        parts = [f"<h1>{self.words(2, 14)}</h1>"] if self.random.random() < 0.8 else []
        for _ in range(self.one_of((1, 2, 3, 5, 8, 12, 20))):
            text = self.words(1, self.one_of((4, 20, 80, 200)))
            items = "".join(f"<li>{self.words(1, 20)}</li>" for _ in range(4))
            shapes = [f"<p>{text}</p>"] * 12 + [f"<h2>{self.words(1, 8)}</h2>", f"<ul>{items}</ul>", f"<div>{text}</div>"]
            shapes += [f"<blockquote><p>{text}</p></blockquote>", f"<table><tr><td>{text}<td>{text}</table>", f"<pre>{text}</pre>"]
            parts.append(self.one_of(shapes))
            if self.random.random() < 0.04:
                parts.append(self.around(self.one_of(AROUND[2:7])))
        return self.element(self.one_of(MAIN_NAMES), "".join(parts), 1)

    def page(self) -> str:
        before = [self.around(k) for k in AROUND[:6] if self.random.random() < 0.45]
        after = [self.around(k) for k in AROUND[2:] if self.random.random() < 0.45]
        middle = self.main()
        for _ in range(self.random.integers(0, 4)):
            beside = self.around(AROUND[5]) if self.random.random() < 0.2 else ""
            middle = self.element(self.one_of(PLAIN_NAMES), middle + beside, 1)
        return f"<html><head><title>x</title></head><body>{''.join(before)}{middle}{''.join(after)}</body></html>"


def training_nodes(pages: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Features and answers (1: main text) of the nodes of generated pages."""
    writer, features, answers = PageWriter(seed), [], []
    for _ in range(pages):
        nodes = parse_page(writer.page())
        main = np.ones(len(nodes))
        for i, node in enumerate(nodes[1:], 1):
            marked = MARKED_MAIN.search(node.attributes)
            main[i] = int(marked[1]) if marked else main[node.parent]
        seen = [node.tag not in HIDDEN for node in nodes]
        features.append(node_features(nodes)[seen])
        answers.append(main[seen])
    return np.concatenate(features), np.concatenate(answers)


class BoostedTrees:
    """Thresholds and leaves of fitted trees as arrays, to judge many nodes of
    a task at once."""

    def __init__(self, model):
        self.weights = np.array(model.treeWeights)
        self.trees = [self._arrays(tree._java_obj.rootNode()) for tree in model.trees]

    @staticmethod
    def _arrays(root) -> tuple[np.ndarray, ...]:
        rows, todo = [], [(root, None, 0)]
        while todo:
            node, parent, side = todo.pop()
            if parent is not None:
                rows[parent][2 + side] = len(rows)
            here = len(rows)
            if node.subtreeDepth():
                split = node.split()
                rows.append([split.featureIndex(), split.threshold(), here, here, 0.0])
                todo += [(node.leftChild(), here, 0), (node.rightChild(), here, 1)]
            else:
                rows.append([0, np.inf, here, here, node.prediction()])
        feature, threshold, left, right, value = map(np.array, zip(*rows, strict=True))
        return feature.astype(int), threshold, left.astype(int), right.astype(int), value

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(features)), np.arange(len(features))
        for weight, (feature, threshold, left, right, value) in zip(self.weights, self.trees, strict=True):
            at = np.zeros(len(features), int)
            for _ in range(TREE_DEPTH):
                at = np.where(features[every, feature[at]] <= threshold[at], left[at], right[at])
            total += weight * value[at]
        return 2 * total


def fit_main_text(spark: SparkSession, pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Learn what main text looks like from ``pages`` generated layouts."""
    features, answers = training_nodes(pages)
    rows = spark.createDataFrame(pa.table([*features.T, answers], names=[*FEATURES, "label"]))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    table = vectors.select("features", "label").coalesce(4).cache()
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.4, seed=1, minInstancesPerNode=5)
    model = BoostedTrees(trees.fit(table))
    table.unpersist()
    return model


def main_text(page: Column, model: BoostedTrees) -> Column:
    """Main text of an HTML page: character references decoded, white space
    inside a block made one space, blocks joined by line breaks.  A null or
    empty page has an empty text.  Nothing is cut off at any length."""

    @text_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            texts = []
            for at in range(0, len(pages), 64):
                trees = [parse_page(p or "") for p in pages.iloc[at : at + 64]]
                odds = model.log_odds(np.concatenate([node_features(t) for t in trees]))
                ends = np.cumsum([len(t) for t in trees])[:-1]
                texts += [chosen_text(t, o) for t, o in zip(trees, np.split(odds, ends), strict=True)]
            yield pd.Series(texts, dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, source_dir, "pages")
    found = pages.select("page_id", "url", main_text(pages["html"], fit_main_text(spark)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
