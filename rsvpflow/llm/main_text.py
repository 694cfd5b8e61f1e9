"""Main text of web pages, chosen by gradient-boosted trees over the elements of each page.

Every element gets features of its subtree (text, links, density), its name and attribute tokens,
its depth and its siblings. Trees boosted on logistic loss say how likely it holds main text. The
choice is made for the whole page at once: what is below a rejected element is rejected too, and of
all such choices the likeliest is taken.

There are no labelled pages, so training pages are laid out here: passages of real pages are put as
articles, menus, sidebars, notices, adverts, forms and comments into many layouts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches

MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    # Quotes hold a ">" only where they begin a value.
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)(>|\Z)",
    re.S,
)
ATTRIBUTES = re.compile(r"(?:^|\s)(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
TOKENS = re.compile(r"[a-z]+")
EMPTY = {*"area base br col embed hr img input link meta source track wbr".split()}
SILENT = {*"script style noscript template textarea select option button iframe object svg math head title".split()}
IN_HEAD = {*"base link meta noscript script style template title".split()}
RAW = {*"script style textarea title".split()}
INLINE = {*"a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()}
ENDS_PARAGRAPH = {*"address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = {*"ul ol dl table".split()}


@dataclass
class Page:
    """Elements in page order and their text pieces; element 0 is the page itself."""

    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    tokens: list[list[str]] = field(default_factory=lambda: [[]])
    pieces: list[tuple[int, str]] = field(default_factory=list)  # element (of a break: -1) and text


def parse(source: str) -> Page:
    """The page's elements; unclosed ones end where browsers end them, near enough for text."""
    page, stack, at = Page(), [0], 0
    silent = [False]  # of each element: whether it or one around it shows no text
    open_now = Counter()  # open elements by name, so that a closing tag without one costs nothing

    def close(i: int) -> None:
        """End the i-th open element and all in it."""
        open_now.subtract(page.names[e] for e in stack[i:])
        del stack[i:]

    def text(piece: str) -> None:
        if page.names[stack[-1]] == "head" and piece.strip():
            close(-1)
        if piece and not silent[stack[-1]]:
            page.pieces.append((stack[-1], html.unescape(piece) if "&" in piece else piece))

    while (mark := MARKUP.search(source, at)) is not None:
        text(source[at : mark.start()])
        at = mark.end()
        closing, name, attributes, _ = mark.groups()
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE:
            page.pieces.append((-1, " "))
        if closing:
            if open_now[name] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if page.names[stack[i]] == name))
            continue
        if page.names[stack[-1]] == "head" and name not in IN_HEAD:  # its closing tag may be left out
            close(-1)
        if name in ENDS_PARAGRAPH and open_now["p"] > 0:
            for i in range(len(stack) - 1, 0, -1):
                if page.names[stack[i]] == "p":
                    close(i)
                    break
                if page.names[stack[i]] not in INLINE:
                    break
        elif name in SAME and any(open_now[n] > 0 for n in SAME[name]):
            for i in range(len(stack) - 1, 0, -1):
                if page.names[stack[i]] in LISTS:
                    break
                if page.names[stack[i]] in SAME[name]:
                    close(i)
                    break
        if name in EMPTY:
            continue
        found = ATTRIBUTES.findall(attributes) if attributes else []
        page.names.append(name)
        page.parents.append(stack[-1])
        silent.append(silent[stack[-1]] or name in SILENT)
        page.tokens.append([t for key, *value in found for t in (TOKENS.findall("".join(value).lower()) or [key.lower()])])
        if name in RAW:  # ends only at its own closing tag
            end = re.compile(rf"</{name}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif not attributes.endswith("/") or name not in ("svg", "math"):
            stack.append(len(page.names) - 1)
            open_now[name] += 1
    text(source[at:])
    return page


def features(page: Page, leaning: dict[str, float]) -> np.ndarray:
    """A row for each element: subtree, density, tokens, depth and siblings."""
    n, parents = len(page.names), page.parents
    own, links, blocks, name = [0.0] * n, [0.0] * n, [0.0] * n, [0.0] * n
    depth, place, children, in_link = [0] * n, [0] * n, [0] * n, [False] * n
    lowest, highest = [0.0] * n, [0.0] * n
    for e, (kind, tokens, p) in enumerate(zip(page.names, page.tokens, parents, strict=True)):
        if tokens:
            values = [leaning.get(t, 0.0) for t in tokens]
            lowest[e], highest[e] = min(values), max(values)
        name[e] = leaning.get(f"<{kind}>", 0.0)
        if e:
            in_link[e] = in_link[p] or kind == "a"
            depth[e], place[e] = depth[p] + 1, children[p]
            children[p] += 1
            blocks[e] = float(kind not in INLINE)
    for e, piece in page.pieces:
        if e >= 0:
            size = len(piece.strip())
            own[e] += size
            if in_link[e]:
                links[e] += size
    total, linked, below = own.copy(), links, blocks
    for e in range(n - 1, 0, -1):
        p = parents[e]
        total[p] += total[e]
        linked[p] += linked[e]
        below[p] += below[e]
    x = np.array([total, own, linked, below, name, lowest, highest, depth, place, children], float)
    total, own, linked, below, name, lowest, highest, depth, place, children = x
    above = np.maximum(parents, 0)
    return np.column_stack([
        np.log1p(total), np.log1p(own), linked / (total + 1), np.log1p(total / (below + 1)), np.log1p(below), total / (total[0] + 1), total / (total[above] + 1),
        name, lowest, highest, name[above], lowest[above], highest[above], depth, place, children[above], children,
    ])


class BoostedTrees:
    """Regression trees on the gradients of logistic loss, over features cut into bins."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.25, bins: int = 24):
        self.depth = depth
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned = self.binned(x)
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
        margin = np.full(len(y), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(binned, y - p, p * (1 - p), rate, bins)
            self.trees.append(tree)
            margin += self._leaf_values(tree, binned)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T, strict=True)])

    def _grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray, rate: float, bins: int) -> tuple:
        inner = 2**self.depth - 1
        column, cut, value = np.zeros(inner, int), np.full(inner, bins), np.zeros(2 ** (self.depth + 1) - 1)
        node = np.zeros(len(x), int)
        for level in range(self.depth):
            for k in range(2**level - 1, 2 ** (level + 1) - 1):
                rows = node == k
                if rows.sum() >= 20:
                    best = 1e-6
                    for c in range(x.shape[1]):
                        g, h = (np.cumsum(np.bincount(x[rows, c], w[rows], bins + 1)) for w in (slope, curve))
                        gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                        if gain.max() > best:
                            best, column[k], cut[k] = gain.max(), c, gain.argmax()
            node = 2 * node + 1 + (x[np.arange(len(x)), column[node]] > cut[node])
        g, h = (np.bincount(node, w, len(value)) for w in (slope, curve))
        return column, cut, rate * g / (h + 1)

    def _leaf_values(self, tree: tuple, x: np.ndarray) -> np.ndarray:
        column, cut, value = tree
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, column[node]] > cut[node])
        return value[node]

    def margins(self, x: np.ndarray) -> np.ndarray:
        binned = self.binned(x)
        return self.start + sum(self._leaf_values(t, binned) for t in self.trees)


def decode(page: Page, margins: np.ndarray) -> np.ndarray:
    """The likeliest set of chosen elements in which every one's parent is chosen."""
    gain = margins.tolist()
    for e in range(len(gain) - 1, 0, -1):
        gain[page.parents[e]] += max(gain[e], 0.0)
    chosen = np.zeros(len(gain), bool)
    chosen[0] = True
    for e in range(1, len(gain)):
        chosen[e] = chosen[page.parents[e]] and gain[e] > 0
    return chosen


def chosen_text(page: Page, chosen: np.ndarray) -> str:
    return " ".join("".join(piece for e, piece in page.pieces if e < 0 or chosen[e]).split())


#: What training pages are laid out with: element and attribute values of main text and of the rest.
MAIN = ["article", "main", "div article", "div content", "div post body", "div entry content", "section story", "div main", "section", "div text", "div"]
REST = {
    "menu": ["nav", "div menu", "ul navigation", "div nav bar", "div breadcrumb", "header", "header site", "div header", "div top links"],
    "side": ["aside", "aside sidebar", "div sidebar", "div related", "div widget", "section recommended", "div newsletter", "div social share", "div popular more"],
    "notice": ["div cookie notice", "div banner", "div consent", "div alert notice", "section privacy", "div popup modal", "div notice"],
    "advert": ["div ad", "div ads", "div advert", "aside advertisement", "div sponsored", "section promo"],
    "form": ["form", "form search", "div subscribe form", "form login", "div contact form"],
    "comments": ["section comments", "div comments", "ol comment list", "div comment", "div disqus thread", "div replies", "section discussion responses"],
    "footer": ["footer", "div footer", "footer site", "div copyright legal"],
}


def layouts(passages: list[str], pages: int, seed: int = 5) -> list[tuple[str, str]]:
    """Pages with known main text, laid out at random from passages."""
    rng = np.random.default_rng(seed)
    texts = [html.escape(p) for p in passages if p.strip()] or ["text"]

    def words(low: int, high: int) -> str:
        found = texts[rng.integers(len(texts))].split() or ["text"]
        while len(found) < low:
            found += texts[rng.integers(len(texts))].split() or ["text"]
        return " ".join(found[: int(rng.integers(low, high + 1))])

    def element(kind: str, inside: str) -> str:
        name, *tokens = kind.split()
        key = rng.choice(["class", "class", "id"])
        return f'<{name}{f" {key}=\"{rng.choice(["-", " ", "_"]).join(tokens)}\"" if tokens else ""}>{inside}</{name}>'

    def rest(kind: str) -> str:
        sort = REST[kind][rng.integers(len(REST[kind]))]
        if kind in ("menu", "side") and rng.random() < 0.7:
            inside = "".join(f'<li><a href="/{i}">{words(1, 4)}</a></li>' for i in range(rng.integers(3, 12)))
            inside = inside if sort.startswith("ul") else f"<ul>{inside}</ul>"
        elif kind == "comments":
            inside = "".join(f"<{t}><b>{words(1, 2)}</b><p>{words(4, 60)}</p></{t}>" for t in ["li" if sort.startswith("ol") else "div"] * int(rng.integers(1, 6)))
        elif kind == "form":
            inside = f"<label>{words(1, 5)}</label><input><p>{words(2, 12)}</p><button>{words(1, 2)}</button>"
        else:
            inside = words(3, 40) if rng.random() < 0.5 else f"<p>{words(3, 40)}</p>"
        return element(sort, inside)

    out = []
    for _ in range(pages):
        heading = [f"<h1>{words(2, 14)}</h1>"] if rng.random() < 0.8 else []
        parts = heading + [
            (f"<p>{words(5, 120)}</p>", f"<p>{words(5, 120)}", f"<p><b>{words(5, 60)}<br>", f"<h2>{words(1, 8)}</h2><p>{words(8, 90)}</p>", f"<ul><li>{words(4, 25)}</li><li>{words(4, 25)}</li></ul>", f"<blockquote>{words(8, 50)}</blockquote>", f'<p>{words(5, 40)} <a href="/x">{words(1, 5)}</a> {words(5, 40)}</p>')[rng.choice(7, p=[0.4, 0.1, 0.15, 0.1, 0.08, 0.05, 0.12])]
            for _ in range(rng.integers(1, 12))
        ]
        # Marks around main text are read back from the parsed page, then taken out.
        kept = [re.sub(r">([^<]+)", lambda m: f">\x02{m[1]}", p) for p in parts]
        if rng.random() < 0.4:
            kept.insert(int(rng.integers(len(heading), len(kept) + 1)), rest(rng.choice(["advert", "side", "notice", "form"])))
        if rng.random() < 0.2:
            kept.append(rest("comments"))
        main = element(MAIN[rng.integers(len(MAIN))], "".join(kept))
        before = [rest(k) for k in ("menu", "notice", "advert", "menu") if rng.random() < 0.6]
        after = [rest(k) for k in ("side", "comments", "advert", "form", "footer", "footer") if rng.random() < 0.5]
        body = "".join([*before, main, *after])
        if rng.random() < 0.4:
            body = element(rng.choice(["div page", "div wrapper", "div container", "div"]), body)
        out.append(f"<!DOCTYPE html><html><head><title>{words(2, 9)}</title><style>p{{}}</style></head><body>{body}</body></html>")
    return out


@dataclass
class Extractor:
    leaning: dict[str, float]
    trees: BoostedTrees

    def texts(self, sources: list[str | None]) -> list[str]:
        """The main text of each page; the trees see all pages' elements at once."""
        pages = [parse(source or "") for source in sources]
        margins = self.trees.margins(np.vstack([features(page, self.leaning) for page in pages]))
        ends = np.cumsum([len(page.names) for page in pages])
        return [chosen_text(page, decode(page, part)) for page, part in zip(pages, np.split(margins, ends[:-1]), strict=True)]


def train(passages: list[str], pages: int = 450) -> Extractor:
    """Fit names' and tokens' leanings to main text, then the trees, on laid-out pages."""
    parsed = [parse(source) for source in layouts(passages, pages)]
    counts: dict[str, list[float]] = {}
    labels = []
    for page in parsed:
        label = np.zeros(len(page.names), bool)
        for e, piece in page.pieces:
            while e >= 0 and "\x02" in piece and not label[e]:
                label[e] = True
                e = page.parents[e]
        page.pieces = [(e, piece.replace("\x02", "")) for e, piece in page.pieces]
        labels.append(label)
        for e, name in enumerate(page.names):
            for token in {f"<{name}>", *page.tokens[e]}:
                counts.setdefault(token, [2.0, 2.0])[int(label[e])] += 1
    leaning = {t: float(np.log(c[1] / c[0])) for t, c in counts.items()}
    return Extractor(leaning, BoostedTrees(np.vstack([features(p, leaning) for p in parsed]), np.concatenate(labels).astype(float)))


def extract_main_text(pages: DataFrame, html_col: str = "html", sample: int = 200) -> DataFrame:
    """Add text, the page's main text, to every row in place of a column of that name.

    Character references are decoded, white space becomes single spaces, blocks are joined in page
    order. Null, empty and textless pages give an empty text. The training layouts take their words
    from `sample` pages, chosen by a hash, of which each gives its first twenty pieces of text.
    """

    def pieces(batch: pa.RecordBatch) -> dict:
        return {"pieces": pa.array([[t.strip() for _, t in parse(x or "").pieces if t.strip()][:20] for x in batch["html"].to_pylist()], pa.list_(pa.string()))}

    source = pages.select(F.col(html_col).alias("html"))
    chosen = source.where("html IS NOT NULL").orderBy(F.xxhash64("html")).limit(sample)
    passages = [p for row in map_batches(chosen, pieces, "pieces array<string>", "html").collect() for p in row.pieces]
    shared = pages.sparkSession.sparkContext.broadcast(train(passages))
    kept = [c for c in pages.columns if c != "text"]
    renamed = pages.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)])
    columns, of = renamed.columns, f"c{kept.index(html_col)}"

    def extract(batch: pa.RecordBatch) -> dict:
        return {c: batch[c] for c in columns} | {"text": pa.array(shared.value.texts(batch[of].to_pylist()), pa.string())}

    types = ", ".join(f"{c} {kind}" for c, kind in renamed.dtypes)
    return map_batches(renamed, extract, f"{types}, text string", of).toDF(*kept, "text")
