"""Extract the main text of web pages using the line-block distribution (Chen Xin, 2010).

With the markup stripped, a page is a list of lines. Summing their lengths over a sliding window
gives a text density that rises sharply where the article begins and drops to zero where it ends.
Menus and notices are short, mostly links and separated by containers, so their density stays low.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.arrays import limit_arrow_batch_size
from txmetrics.llm.frames import sanitise_text
from txmetrics.llm.html_lines import Line, extract_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """Thresholds for selecting article regions by text density.

    Density is the character count over `window` lines. The largest region is the main region,
    however short it is, and the size of a region with the page title is weighted by
    `title_factor`. Another region is included if its peak density reaches `surge` and it either
    shares the main region's nesting and has at least `alike_share` of its size, or has a unique
    nesting and at least `other_share`. Regions that repeat under a different nesting, such as
    comments and teasers, are excluded.
    """

    window: int = 3
    surge: int = 120
    title_factor: float = 3.0
    alike_share: float = 0.2
    other_share: float = 0.6


class _DenseRegion(NamedTuple):
    """A half-open range [start, end) of lines with non-zero text density."""

    start: int
    end: int
    size: int
    peak: int
    nesting: int
    has_title: bool


def with_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add or replace `text` with the article extracted from the full `html`, one line per block.

    Character references are decoded and whitespace within a block is collapsed. A null or empty
    page, or one without an article, yields an empty string, and malformed markup is parsed on a
    best-effort basis. All rows are kept, including duplicates, and nothing is shuffled.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py(), config) for html in html_batch),
            pa.string(),
        )

    return limit_arrow_batch_size(pages).withColumn(
        "text", extract(sanitise_text("html"))
    )


def extract_main_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Return the text from the first to last article region, dropping consecutive link lines."""
    lines = extract_lines(html)
    regions = _find_dense_regions(lines, config)
    if not regions:
        return ""
    main_region = max(
        regions,
        key=lambda region: region.size
        * (config.title_factor if region.has_title else 1),
    )
    nesting_counts = Counter(region.nesting for region in regions)

    def is_article_region(region: _DenseRegion) -> bool:
        if region.nesting == main_region.nesting:
            return region.size >= config.alike_share * main_region.size
        return (
            nesting_counts[region.nesting] == 1
            and region.size >= config.other_share * main_region.size
        )

    selected = [
        region
        for region in regions
        if region is main_region
        or (region.peak >= config.surge and is_article_region(region))
    ]
    if sum(region.nesting == main_region.nesting for region in selected) > 1:
        # The article spans containers with the same nesting, so include the short ones too.
        selected = sorted(
            {
                *selected,
                *(
                    region
                    for region in regions
                    if region.nesting == main_region.nesting
                ),
            }
        )
    first_index = regions.index(selected[0])
    if (
        first_index
        and regions[first_index - 1].has_title
        and not any(region.has_title for region in selected)
    ):
        # The title and lead paragraph are in a separate container.
        selected.insert(0, regions[first_index - 1])
    article_lines = (
        line for line in lines[selected[0].start : selected[-1].end] if line.text
    )
    runs = (
        list(run) for _, run in groupby(article_lines, key=lambda line: line.is_link)
    )
    return "\n".join(
        line.text for run in runs if len(run) == 1 or not run[0].is_link for line in run
    )


def _find_dense_regions(
    lines: list[Line], config: LineBlockConfig
) -> list[_DenseRegion]:
    """Find the regions of non-zero text density.

    A heading-only region is merged into the next region, unless that starts with its own heading.
    """
    weights = np.array([0, *(line.weight for line in lines), 0])
    # Entry i sums the window that ends with line i - 1.
    density = np.convolve(weights, np.ones(config.window, dtype=np.int64))
    regions, after_heading = [], False
    for start, falling_edge in np.flatnonzero(np.diff(density > 0)).reshape(-1, 2):
        if after_heading and not lines[start].heading:
            start = regions.pop().start
        end = falling_edge - config.window + 1
        content_lines = [line for line in lines[start:end] if line.weight]
        size = sum(line.weight for line in content_lines)
        peak = density[start : falling_edge + 1].max()
        nesting = max(content_lines, key=lambda line: line.weight).nesting
        has_title = any(line.heading == "h1" for line in content_lines)
        regions.append(_DenseRegion(start, end, size, peak, nesting, has_title))
        after_heading = all(line.heading for line in content_lines)
    return regions
