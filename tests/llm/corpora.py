"""Small synthetic corpora and naive reference implementations of the deduplication operators."""

import random
import re

import pyarrow as pa
from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_documents(spark, rows, **extra_columns):
    """Create a multi-partition DataFrame from (doc_id, text) pairs, with constant extra columns."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{name: pa.repeat(value, len(rows)) for name, value in extra_columns.items()},
    }
    return spark.createDataFrame(pa.table(columns))


def make_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeiouklmnprstäé€𝄞", k=rng.randint(1, 9)))
        for _ in range(num_words)
    )


def make_repetitive_corpus(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate exact and near duplicates, shared and overlapping passages, periodic texts, and edge-case rows."""
    rng = random.Random(seed)
    passages = [make_random_text(rng, rng.randint(5, 90)).split() for _ in range(6)]

    def sample_excerpt() -> str:
        passage = rng.choice(passages)
        return rng.choice([" ", " ", "\n", " \t"]).join(
            passage[rng.randrange(4) : len(passage) - rng.randrange(4)]
        )

    texts = [
        " ".join(
            rng.choice([sample_excerpt(), make_random_text(rng, 12)])
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(150)
    ]
    texts += [texts[0]] * 70 + [text.replace("a", "b", 1) for text in texts[:20]]
    texts += [None, "", " \n ", "x", "a" * 700, "ab " * 300, "\0" * 260, "\0\1" * 90]
    texts.append(f"{make_random_text(rng, 30_000)} {texts[1]}")
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_row = (2**62, make_random_text(rng, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (2**62, "z " + duplicate_row[1]),
        (None, texts[0]),
        (None, None),
    ]


def mark_repeated_tokens(rows, tokenize, window_size: int):
    """Yield each row with its tokens and a mask of the tokens covered by a previously seen window."""
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    ):
        tokens = tokenize(text or "")
        duplicate_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1 if doc_id is not None else 0):
            if (window := tokens[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        yield doc_id, text, tokens, duplicate_mask


def find_covered_spans(duplicate_mask) -> tuple:
    return tuple(run.span() for run in re.finditer(b"\1+", bytes(duplicate_mask)))


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in WORD.findall(text or "")]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs of unsigned fingerprints."""
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for doc_id in queue:
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and (fingerprint ^ fingerprints[doc_id]).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root
                    queue.append(other_id)
    return component_ids


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def runs_python(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
