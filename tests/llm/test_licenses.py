"""License scans; the texts around the licenses are made up for the tests."""

import random
import time

import numpy as np
import pytest

from sheetflow.llm import licenses
from sheetflow.llm.license_texts import templates

NAMED = templates()


def scan(spark, rows, **options):
    found = licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string, license string, start string"), **options).collect()
    return sorted((r.doc_id, r.start, r.license, r.end, r.coverage) for r in found)


def test_notice_and_license_in_one_text(spark):
    text = "Some code ä.\nreleased under the mit license!\nPermission to use, copy, modify, and distribute this software for any " \
           "purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice " \
           "appear in all copies. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS " \
           "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR " \
           "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR " \
           "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH " \
           "THE USE OR PERFORMANCE OF THIS SOFTWARE."
    rows = scan(spark, [(1, text, "clash", "clash"), (2, None, None, None), (3, "No license here.", None, None), (4, "", None, None)])
    assert [(r[0], r[2]) for r in rows] == [(1, "MIT notice"), (1, "ISC")] and min(r[4] for r in rows) > 0.9
    assert text[rows[0][1] : rows[0][3]] == "released under the mit license"
    assert scan(spark, [(7, text, None, None), (7, text, None, None)]) == sorted(2 * [(7, *r[1:]) for r in rows])


def test_every_license_is_reported_as_itself(spark):
    """Whole, and with a word in 40 replaced."""
    rng, names = random.Random(3), sorted(NAMED)
    edited = {n: " ".join("other" if rng.random() < 1 / 40 and len(NAMED[n]) > 500 else w for w in NAMED[n].split()) for n in names}
    rows = scan(spark, [(2 * i + k, f"Über uns.\n\n{(NAMED, edited)[k][n]}\n\nThe end.", None, None) for i, n in enumerate(names) for k in (0, 1)])
    assert [(r[0], r[2]) for r in rows] == [(2 * i + k, n) for i, n in enumerate(names) for k in (0, 1)]
    assert all(r[4] == 1 for r in rows if r[0] % 2 == 0) and min(r[4] for r in rows) > 0.9


def test_repeats_in_a_long_text(spark):
    began = time.time()
    rows = scan(spark, [(1, "of the License, in the Software without restriction, " * 20_000, None, None), (2, "All rights reserved. " * 5000, None, None)])
    assert [r[:3] for r in rows] == [(2, 21 * i, "Rights reserved") for i in range(5000)]
    assert time.time() - began < 60


def test_no_rows(spark):
    assert scan(spark, []) == []


@pytest.mark.parametrize("seed", range(30))
def test_alignment_equals_all_cells(seed):
    """Against a plain local alignment over all cells, on few words, so that ties and repeats are common."""
    rng = np.random.default_rng(seed)
    template, text = (rng.integers(0, 4, n).astype(np.uint64) for n in (12, 20))
    score = np.zeros((13, 21), int)
    for i in range(12):
        for j in range(20):
            score[i + 1, j + 1] = max(0, score[i, j] + (1 if template[i] == text[j] else -1), score[i, j + 1] - 1, score[i + 1, j] - 1)
    matched, first, last = licenses.aligned(template, text, 0, 32)
    assert score[:, last + 1].max() == score.max() and score.max() <= matched <= last - first + 1
