"""Extract the main text of web pages using line-block text density (Chen, 2010).

A page is reduced to a sequence of text lines, with blank lines at layout boundaries. Text density
over a sliding window rises sharply where the article begins and drops to zero where it ends.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lockweave.llm.batches import annotate
from lockweave.llm.html_lines import Element, Line, extract_lines

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 120
# Minimum text length, relative to the longest region, for another region to join the article.
_MIN_CANDIDATE_RATIO = 0.3
# Maximum distance, in regions, from a title to the dense region it belongs to.
_MAX_TITLE_DISTANCE = 2


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    window: int = WINDOW_LINES,
    surge: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order and whitespace collapsed.

    Character references are decoded. Pages are parsed in full without a shuffle, returning one row
    per input row. Null, empty and boilerplate-only pages produce an empty string. Regions tied on
    weight are all kept. A page too short to reach the density threshold ``surge`` uses its own
    peak density instead.
    """

    def process_batch(batch: pa.Array) -> list[tuple[str]]:
        return [(extract_page_text(page, window, surge),) for page in batch.to_pylist()]

    return annotate(pages, html, "text string", process_batch)


class _TextRegion(NamedTuple):
    """A run of lines with nonzero density, its text length (``mass``) and its peak window sum."""

    lines: list[Line]
    mass: int
    peak: int

    @property
    def part(self) -> Element | None:
        return _find_layout_container(self.lines[0].element)

    @property
    def is_titled(self) -> bool:
        return any(line.is_title for line in self.lines)


def extract_page_text(
    page: str, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the text from the first dense region to the last, skipping runs of links in between.

    Regions are always selected by density first. Only then can a ``main`` or ``article`` element
    trim the selection, or an ``article`` element extend it.
    """
    lines = extract_lines(page)
    regions = list(_find_text_regions(_pad_container_boundaries(lines, window), window))
    if not regions:
        return ""
    selected = _select_dense_regions(_filter_to_title_container(regions, surge), surge)
    selected = _trim_regions(_trim_regions(selected, "main"), "article")
    return " ".join(line.text for line in _expand_to_articles(selected, lines, window))


def _find_text_regions(lines: list[Line | None], window: int) -> Iterator[_TextRegion]:
    """Yield regions that start at a line with nonzero weight and end where the density is zero."""
    weights = [line.weight if line else 0 for line in lines]
    densities = [sum(weights[i : i + window]) for i in range(len(weights) + 1)]
    start = None
    for i, density in enumerate(densities):
        if start is None and density and weights[i]:
            start = i
        elif start is not None and not density:
            yield _TextRegion(
                lines[start:i], sum(weights[start:i]), max(densities[start:i])
            )
            start = None


def _filter_to_title_container(
    regions: list[_TextRegion], surge: int
) -> list[_TextRegion]:
    """Keep only the regions in the title's layout container.

    The filter is skipped if the container holds just a heading, if there is far more text before
    or after it, or if a competing dense region has its own title.
    """
    titled_regions = [region for region in regions if region.is_titled]
    container = (
        max(titled_regions, key=lambda region: region.mass).part
        if titled_regions
        else None
    )
    if container is None or container.lines < 2:
        return regions
    indices = [
        i
        for i, region in enumerate(regions)
        if container.holds(region.lines[0].element)
    ]
    first, end = indices[0], indices[-1] + 1
    weight = max(sum(region.mass for region in regions[first:end]), surge)
    for outside in (regions[:first], regions[end:]):
        candidates = [
            region
            for region in outside
            if region.mass >= max(_MIN_CANDIDATE_RATIO * weight, surge)
        ]
        is_outweighed = (
            _MIN_CANDIDATE_RATIO * sum(region.mass for region in candidates) > weight
        )
        if is_outweighed or any(region.is_titled for region in candidates):
            return regions
    return regions[first:end]


def _select_dense_regions(regions: list[_TextRegion], surge: int) -> list[_TextRegion]:
    """Select the range covering the dense regions, their containers and a nearby earlier title."""
    longest = max(regions, key=lambda region: region.mass)
    min_peak = min(surge, longest.peak)
    min_weight = _MIN_CANDIDATE_RATIO * longest.mass
    is_dense = [
        region.peak >= min_peak and region.mass >= min_weight for region in regions
    ]
    containers = {region.part for region in compress(regions, is_dense)}
    containers = {
        container for container in containers if container and container.tag != "body"
    }
    indices = [
        i
        for i, region in enumerate(regions)
        if is_dense[i] or region.part in containers
    ]
    title_range = range(max(indices[0] - _MAX_TITLE_DISTANCE, 0), indices[0] + 1)
    first = max((i for i in title_range if regions[i].is_titled), default=indices[0])
    return regions[first : indices[-1] + 1]


def _trim_regions(regions: list[_TextRegion], tag: str) -> list[_TextRegion]:
    """Trim untitled leading and trailing regions outside the dominant ``tag`` elements.

    ``tag`` is ``article`` or ``main``. Nothing is trimmed unless one such element has more weight
    than the text outside all of them.
    """
    weights = _sum_weights_by_element(_flatten_regions(regions), tag)
    max_weight = max(weights.values())
    if weights[None] == max_weight:
        return regions
    min_weight = _MIN_CANDIDATE_RATIO * max_weight
    selected = {
        element
        for element, weight in weights.items()
        if element and weight >= min_weight
    }
    indices = [
        i
        for i, region in enumerate(regions)
        if region.is_titled
        or not selected.isdisjoint(_sum_weights_by_element(region.lines, tag))
    ]
    return regions[indices[0] : indices[-1] + 1]


def _expand_to_articles(
    regions: list[_TextRegion], lines: list[Line], window: int
) -> list[Line]:
    """Expand the selected lines to their ``article`` elements and comparably long titled ones."""
    selected_lines = _flatten_regions(regions)
    weights = _sum_weights_by_element(lines, "article")
    articles = {line.element.article for line in selected_lines} - {None}
    if not articles:
        return selected_lines
    min_weight = _MIN_CANDIDATE_RATIO * max(
        _sum_weights_by_element(selected_lines, "article")[None],
        *map(weights.get, articles)
    )
    titled_articles = {line.element.article for line in lines if line.is_title} - {None}
    articles |= {
        article for article in titled_articles if weights[article] >= min_weight
    }
    article_lines = [line for line in lines if line.element.article in articles]
    selected_ids = {
        id(line)
        for line in selected_lines
        + _flatten_regions(_find_text_regions(article_lines, window))
    }
    return [line for line in lines if id(line) in selected_ids]


def _flatten_regions(regions: Iterable[_TextRegion]) -> list[Line]:
    return [line for region in regions for line in region.lines]


def _sum_weights_by_element(lines: list[Line], tag: str) -> Counter:
    """Sum line weights by enclosing ``article`` or ``main`` element, with the rest under ``None``."""
    weights = Counter()
    for line in lines:
        weights[getattr(line.element, tag)] += line.weight
    return weights


def _pad_container_boundaries(lines: list[Line], window: int) -> list[Line | None]:
    """Insert ``window`` blank lines wherever the layout container changes."""
    padded_lines, previous = [], None
    for line in lines:
        container = _find_layout_container(line.element)
        padded_lines += [line] if container is previous else [*[None] * window, line]
        previous = container
    return padded_lines


def _find_layout_container(element: Element) -> Element | None:
    """Return the nearest container that groups lines.

    A container holding only its own single line of text is treated as a paragraph.
    """
    container = element.container
    if container is element and element.lines == 1:
        container = element.parent.container
    while container and container.tag == "section":
        container = container.parent.container
    return container
