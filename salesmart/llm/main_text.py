"""The main text of web pages, from flat text blocks and a decision tree.

A page is cut at its block tags. Each block is described by its words, the part
of them in links, the same of its neighbours, its kind, the nearest landmark
around it and names that often mark something else; a small decision tree, fitted to the labelled pages below, then says
whether it belongs to the article.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is no text of the page.
SKIPPED = {"script", "style", "head", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "select", "button", "object", "canvas", "audio", "video"}
#: Those whose content goes on to the end of the page if no tag ends them; the others are then taken as empty.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that close themselves when the next one starts, and so are no containers here.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "option", "h1", "h2", "h3", "h4", "h5", "h6", "pre"}
#: Elements that hold running text or its headings.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre"}
ARTICLE_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ARTICLE_NAMES = {"article", "main", "content", "post", "entry", "story"}
OTHER_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "contentinfo",
    "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
    "popup", "promo", "promoted", "promotion", "related", "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}


@dataclass
class Block:
    text: str
    linked: int
    landmark: int
    named: int
    prose: int

    def measures(self) -> tuple[int, float]:
        words = len(self.text.split())
        return words, self.linked / words if words else 0.0


def _landmark(tag: str, attributes: str, inside: int) -> tuple[int, int]:
    """1 if an element marks an article, -1 if it marks something else, 0 if
    neither; and how far its names speak against an article: 2 for a whole name,
    1 for a part of one, unless it says that something is there or missing
    (``has-sidebar``). In an article they are a hint only, since sections are
    named for their subjects, and ids of headings and paragraphs are just anchors."""
    if tag == "header" and inside > 0:  # an article's own heading
        return 0, 0
    if tag in ARTICLE_TAGS:
        return 1, 0
    if tag in OTHER_TAGS:
        return -1, 0
    if "=" not in attributes:
        return 0, 0
    found = [(m[1].lower(), "".join(filter(None, m.groups()[1:])).lower()) for m in ATTRIBUTE.finditer(attributes)]
    names = {x for kind, value in found if kind != "id" or tag not in LOOSE for x in value.split()}
    parts = {x for name in names if not re.search("(^|[_-])(has|with|no|without)[_-]", name) for x in re.split("[_-]+", name)}
    if parts & OTHER_NAMES:
        return (0 if inside > 0 else -1), 1 + bool(names & OTHER_NAMES)
    return int(bool(parts & ARTICLE_NAMES)), 0


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded
    and white space made single. Comments and elements in ``SKIPPED`` have none."""
    found: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, int, int]] = []  # each with the landmark and the names that hold in it
    unended: set[str] = set()
    at, in_link, own, prose = 0, False, (0, 0), 0  # own: what holds in an element without a container

    def within(mark: int, named: int) -> tuple[int, int]:
        around = stack[-1][1:] if stack else (0, 0)
        return (mark, named) if mark else (around[0], max(around[1], named))

    def close() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                links = len(html.unescape(" ".join(linked)).split()) if linked else 0
                found.append(Block(text, links, *within(*own), prose))
            parts.clear()
            linked.clear()

    while m := TAG.search(page, at):
        if m.start() > at:
            parts.append(page[at : m.start()])
            if in_link:
                linked.append(parts[-1])
        at = m.end()
        if not (tag := (m[2] or "").lower()):
            continue
        if m[1]:
            if tag == "a":
                in_link = False
            elif tag not in INLINE:
                close()
                own, prose = (0, 0), 0
                if any(x[0] == tag for x in stack):
                    while stack.pop()[0] != tag:
                        pass
        elif tag in SKIPPED:
            if tag in unended or (tag in ("svg", "math") and m[3].endswith("/")):
                continue
            if end := re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at):
                at = end.end()
            elif tag in RAW:
                at = len(page)
            else:
                unended.add(tag)
        elif tag == "a":
            in_link = True
        elif tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close()
            mark = _landmark(tag, m[3], within(0, 0)[0])
            own, prose = mark if tag in LOOSE else (0, 0), (tag in LOOSE) + (tag in PROSE)
            if tag not in VOID and tag not in LOOSE:
                stack.append((tag, *within(*mark)))
    if at < len(page):
        parts.append(page[at:])
    close()
    return found


def features(found: list[Block]) -> np.ndarray:
    """A row for each block: landmark, names, kind (2 for running text, 1 for an
    item or cell, 0 for any other), then words and link density of the
    block, of the one before and of the one after."""
    own = [(0, 0.0), *(b.measures() for b in found), (0, 0.0)]
    return np.array([[b.landmark, b.named, b.prose, *own[i + 1], *own[i], *own[i + 2]] for i, b in enumerate(found)], float).reshape(-1, 9)


#: Pages made up for training: pieces of markup, each with 1 if its text belongs to the article and 0 if not.
LABELLED = (
    ((0, "<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a><li>Today</ul></nav>"), (0, "<div class=ad>Buy two lamps and get one more for free this week only.</div>"),
     (1, "<article><h1>Rain</h1><p>It rained all day.<p>Yes.<p>The river rose by a metre, and the two lower bridges were closed until the next morning.</article>"), (0, "<footer>All rights reserved.</footer>")),
    ((0, "<header><a href=/>The Post</a><p>News since 1900</header>"), (0, "<aside><p>The most read story of the week tells how a small town by the sea lost its only bakery.</aside>"),
     (1, "<main><h2>Bread</h2><p>Short.<p><a href=/x>A linked line</a><p>Flour, water and salt are all that a good loaf needs, says the baker.</main>"), (0, "<form><label>Your mail</label> Get our letter every week</form>")),
    ((0, "<div><a href=/>Start</a> <a href=/a>About us</a> <a href=/c>Contact</a></div>"), (0, "<div>Menu</div>"),
     (1, "<div><p>The museum opens its new hall on Sunday with pictures that nobody has seen for more than eighty years.<p>Visitors should bring time, since the guards let in only fifty people at once and the queue is long.</div>"),
     (0, "<div><a href=/1>Ten tips for your garden</a> <a href=/2>What the mayor said</a> <a href=/3>Older stories</a></div>"), (0, "<div>Imprint</div>")),
    ((0, "<div>Log in</div>"), (0, "<div><a href=/s>Sport</a> <a href=/w>Weather</a></div>"),
     (1, "<div>The match ended without a goal, although both teams had their chances in the last ten minutes of the game.</div><div>The coach was pleased with the young players and praised the work of the whole team after the break.</div>"),
     (0, "<div class=comments><p>I was there and it was the most boring match that I have seen in all my life, honestly.<p>So true!</div>"), (0, "<div><a href=/t>Terms</a></div>")),
    ((0, "<div>The Daily Lamp</div><ul><li><a href=/>Home</a><li><a href=/w>World</a><li><a href=/s>Sport and games</a></ul>"),
     (1, "<div><h1>Storm closes the harbour</h1><p>By our own reporter</p><p>The storm came in the night.</p><p>No ship could leave the harbour until noon, and the ferry to the islands stayed in port all day.</p><h2>What comes next</h2><p>More rain.</p><p>The wind should drop by Friday.</p></div>"),
     (0, "<div>Lamps at half price</div><div><a href=/1>Ten things to do in the old town when it rains</a> <a href=/2>How the ferry got its name and why it was changed</a> <a href=/3>The best soup of the coast</a></div><div>All rights reserved</div>")),
    ((0, "<div><a href=/>Home</a> <a href=/r>Recipes</a> <a href=/b>Books</a> <a href=/v>Videos</a> <a href=/c>Courses</a> <a href=/m>My own page</a> <a href=/h>Help for new readers</a> <a href=/l>Letters to the kitchen</a> <a href=/x>Log out</a></div>"),
     (1, "<h1>Soup</h1><p>Cut the onions.</p><p>Fry them in <a href=/o>oil</a> until they are soft and brown.</p><p>Add water.</p><h3>Tips</h3><p>Old bread makes it thick.</p>"),
     (0, "<ul><li><a href=/1>Bread</a><li><a href=/2>A cake for every day of the week</a></ul><p><a href=/p>Privacy</a> <a href=/t>Terms</a></p><div>Made in the north</div>")),
    ((0, "<main><div><a href=/a>News</a> <a href=/b>Sport</a> <a href=/c>Travel</a></div><ul><li><a href=/d>Money</a><li><a href=/e>Work and life</a></ul>"),
     (1, "<h1>A new bridge</h1><p>The bridge opens today.</p><p>It took six years to build, and it cost twice as much as the council had planned at first.</p>"),
     (0, "<div>New shoes for less</div>"), (1, "<p>Cars must wait.</p><p>Only people on foot and on bicycles may cross it before the summer, says the mayor.</p><ul><li>Open from six<li>Closed at night</ul><p>Entry is free.</p>"),
     (0, "<div><a href=/1>Why the old bridge had to go after a hundred years</a> <a href=/2>Six walks along the river that you can do with children</a></div><div>Order now and save</div></main>")),
    ((1, "<article><h2 id=search-methods>How we searched</h2><p>We read every paper.</p><section id=related-work><h2>Earlier work</h2><p>Few have asked this.</p><p>Two teams counted birds by ear and found that most of them sing before the sun is up.</p></section>"),
     (0, "<div class=related-posts><a href=/1>Birds of the lake</a> <a href=/2>Why owls are so quiet when they fly</a></div><div class=share-buttons>Tell your friends</div><div class=ad-box>Get a bird house today</div>"),
     (1, "<section id=social-effects><p>Prices fell.</p><p>People slept longer.</p><p>Most of those asked said that they now hear the birds again in the morning.</p></section>"),
     (0, "<div class=comments><p>Great read!</p><p>I have heard them too, each morning at four, and I can't say that I like it very much.</p></div><p class=ad>Buy now</p></article>")),
    ((1, "<article><p>Hello.</article>"),),
    ((1, "<article><h1>Notes</h1><p><a href=/n>All of the notes as one file</a><p>See there.</article>"),),
    ((0, "<header>The Garden Letter</header>"), (1, "<main><h1>Roses</h1><div>Cut them back in March, when the frost is over and before the first leaves have come out.</div><table><tr><td>Red<td>June<tr><td>White<td>July</table><p>Water them well.</p></main>"),
     (0, "<footer><p>Write to the garden office if you would like to have this letter on paper, which is free of charge for members.</footer>")),
    ((0, "<nav>All of our pages about gardens, lakes, birds, boats and bridges can be found in the list that opens here</nav>"),
     (1, "<main><h1>Boats</h1><p>Old boats need care.</p>"), (0, "<div>Paint at low prices</div>"),
     (1, "<p>Take them out of the water before the first frost and let the wood dry for some weeks under a roof.</p>"), (0, "<div>Your new boat is waiting for you</div>"),
     (1, "<p>Then paint.</p><div>Two thin coats are better than a thick one, and each of them should dry for a whole day before you go on.</div></main>"),
     (0, "<footer>&copy; The Boat Letter. All texts and pictures belong to those who made them and may not be printed anywhere without their word.</footer>")),
    ((0, "<header>A letter for all who like to walk, with new paths through woods and over hills on every first Monday of the month</header>"),
     (1, "<article><h1>Up the hill</h1><p>Start early.</p>"), (0, "<div>Boots for every foot</div>"), (1, "<p>The path is steep.</p><ol><li>Cross the stream<li>Turn left at the oak</ol><p>From the top you see three lakes and, on clear days, the sea.</p></article>"),
     (0, "<aside>Those who walk with us for a whole year get a hat, a map of all paths and a warm meal at the end</aside><form>Write down your name and the street that you live in, and we will send the next letter to your door</form>"),
     (0, "<footer>Printed by the friends of the hill, who thank all of those who gave money, time or cake for this letter</footer>")),
    ((0, "<div>Town Paper</div><div><a href=/>Start</a> <a href=/k>Culture</a></div>"),
     (1, "<div>The library will stay open until midnight from next week on, since more and more students ask for a quiet place to read.</div><div>Two guards and one librarian will be there in the late hours, and hot tea is sold at the door for a small price.</div>"
         "<div>The town had tried the same four years ago, but at that time hardly anyone came after nine and the money ran out.</div><div>This time the university pays half of the cost, and it has promised to do so for at least three years, whatever the number of readers may be.</div>"),
     (0, "<div><a href=/1>What to read in a long winter when the evenings are dark and cold</a> <a href=/2>The man who gave his ten thousand books to the town</a></div><div>Imprint</div>")),
    ((0, "<div><a href=/1>All about cars, trains, ships and planes</a> <a href=/2>Tests of new cars that cost less than you think</a> <a href=/3>Letters from our readers</a></div>"),
     (1, "<div>The night train to the south runs again after a break of eleven years, and all beds for the first month are sold.</div><div>It leaves at eight in the evening and reaches the sea at seven in the morning, with only two stops on its way through the mountains.</div>"
         "<div>Those who have no bed can sit in one of the two old coaches at the end of the train, which have been painted blue.</div>"),
     (0, "<div>Cheap beds here</div><div><a href=/t>Terms</a></div>")),
    ((0, "<p>The Farm Paper</p><p><a href=/>Start</a> <a href=/m>Milk</a></p>"), (1, "<h1>Cows like music</h1><p>They give more milk.</p><p>A farmer in the west has played slow songs to his cows for two years and wrote down what they gave.</p><p>It was a tenth more.</p>"),
     (0, "<p><a href=/1>Why hens stop laying in winter and what helps</a></p><p>Printed in the west</p><p><a href=/t>Terms</a></p><p>All rights reserved</p>")),
    ((0, "<p>Since 1950</p><p><a href=/>Start</a> <a href=/g>Games</a></p><p>Log in here</p><p><a href=/n>New here?</a></p>"), (1, "<h2>Chess for all</h2><p>The club meets on Mondays.</p><p>Boards are there.</p><p>Nobody has to know the rules, since there is always someone who likes to explain them.</p>"),
     (0, "<p><a href=/1>How to win in ten moves</a></p><p>Follow our club</p><p><a href=/p>Privacy</a></p><p>Made with love</p>")),
)


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8):
    """A decision tree as nested (feature, threshold, below, above), with the
    part of positive labels at its leaves. Splits lower the Gini impurity most."""
    part = float(labels.mean())
    if depth == 0 or part in (0.0, 1.0):
        return part
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < threshold
            impurity = sum(s.sum() * labels[s].mean() * (1 - labels[s].mean()) for s in (below, ~below))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(threshold), below)
    if best is None:
        return part
    _, feature, threshold, below = best
    return feature, threshold, fit_tree(rows[below], labels[below], depth - 1), fit_tree(rows[~below], labels[~below], depth - 1)


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The blocks of the labelled pages: their features and labels."""
    rows, labels = [], []
    for page in LABELLED:
        rows.append(features(blocks("".join(markup for _, markup in page))))
        labels += [label for label, markup in page for _ in blocks(markup)]
    return np.concatenate(rows), np.array(labels)


def is_article(tree, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] < tree[1] else tree[3]
    return tree > 0.5


def main_text(page: str, tree) -> str:
    found = blocks(page)
    return "\n".join(b.text for b, row in zip(found, features(found)) if is_article(tree, row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of each whole page, its blocks joined by line
    breaks, and ``n_chars``, its code points.

    A null, empty or textless page has an empty text. Rows are kept as they
    are; columns of the input with these names are replaced.
    """
    tree = fit_tree(*labelled_blocks())

    @F.arrow_udf("string")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([main_text(t.as_py() or "", tree) for t in texts], pa.string())

    found = pages.withColumn("text", extract("html"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
