"""Photo jobs: list, label, profile, deduplicate, balance, split, decode, resize,
augment and scale the images of a photo store.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
``image_files`` table, and returns a lazy DataFrame.  The store keeps labelled photos
under ``<root>labelled/<class>/`` and unlabelled arrivals under ``<root>inbox/``;
the root is a parameter.  Jobs that leave tables behind write them to a fresh folder
under the session's shared work root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.hashing import hash_prefix52, seeded_hash, uniform
from canopy.functions.partitions import spread_small_scan
from canopy.functions.ranking import with_position
from canopy.operators import pixels as PX
from canopy.operators.sampling import cut_points
from canopy.session import new_run_dir
from canopy.sources import photos as P

STORE_ROOT = "file:/lake/animals/"
SIZE = 100
CHANNELS = 3
SAMPLE_SEED = 42
MAX_ROWS, MAX_LABELS, MAX_PER_LABEL = 150, 4, 50
SPLIT = (("train", 0.8), ("test", 0.2))
FLIP_SEEDS = (42, 123)
WARP_SEED, WARP_DELTA = 42, 42.0
# augmentation stages in training order: (stage, transform)
STAGES = ((0, "none"), (1, "flip"), (2, "warp"), (3, "flip"), (4, "ycrcb"))


def labelled_root(root: str = STORE_ROOT) -> str:
    return root + "labelled/"


def inbox_root(root: str = STORE_ROOT) -> str:
    return root + "inbox/"


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.load_files(spark, f"{tables_dir}/image_files.parquet")


def listed_with_content(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Listed files with their bytes, spread over the cluster for pixel work."""
    f = files(spark, tables_dir)
    return spread_small_scan(f.filter(P.is_listed(F.col("path"))).select(
        "path", P.relative(F.col("path"), root).alias("rel_path"), "length", "content"))


# ---------------------------------------------------------------- listing and labels

def image_list_files(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return P.list_images(files(spark, tables_dir), root)


def labelled_files(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return P.label_from_path(image_list_files(spark, tables_dir, root), labelled_root(root))


def image_label_from_path(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return labelled_files(spark, tables_dir, root).select("path", "label_name")


def image_label_index(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return P.label_index(labelled_files(spark, tables_dir, root))


def image_decode(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return P.decoded_info(listed_with_content(spark, tables_dir, root))


def image_dataset_profile(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Per class folder and for the inbox, in one scan: each file is decoded at most once."""
    f = files(spark, tables_dir)
    p = F.col("path")
    folder = F.when(p.startswith(labelled_root(root)), P.parent_name(p)).when(p.startswith(inbox_root(root)), "inbox")
    scoped = spread_small_scan(f.select("path", "length", "content", folder.alias("folder"), P.is_listed(p).alias("listed"))
                               .filter(F.col("folder").isNotNull()))

    def kernel(row):
        info = {"folder": row["folder"], "length": row["length"], "listed": row["listed"], "valid": False}
        if row["listed"] and row["length"]:
            img = P.decode_png(row["content"])
            if img is not None:
                info.update(valid=True, n_channels=img.shape[2], min_side=min(img.shape[:2]), max_side=max(img.shape[:2]))
        yield info

    per_file = P.map_images(
        scoped, kernel,
        "folder string, length bigint, listed boolean, valid boolean, n_channels int, min_side int, max_side int",
        ["folder", "length", "listed", "content"],
    )
    listed, valid, ch = F.col("listed"), F.col("valid"), F.col("n_channels")

    def count_if(cond):
        return F.sum(cond.cast("bigint")).cast("bigint")

    return per_file.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), count_if(listed).alias("n_listed"), count_if(valid).alias("n_valid"),
        count_if(listed & (F.col("length") == 0)).alias("n_empty"),
        count_if(listed & (F.col("length") > 0) & ~valid).alias("n_broken"),
        count_if(valid & (ch == 1)).alias("n_grey"), count_if(valid & (ch == 3)).alias("n_rgb"),
        count_if(valid & (ch == 4)).alias("n_rgba"),
        F.min("min_side").alias("min_side"), F.max("max_side").alias("max_side"),
        F.sum("length").cast("bigint").alias("total_bytes"),
    )


def image_duplicate_content(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Groups of listed, non-empty files with byte-identical content.

    Files are grouped on length and SHA-256 of the bytes, computed in the scan, so the
    shuffle carries a digest per file rather than the content itself.
    """
    f = files(spark, tables_dir)
    p = F.col("path")
    keyed = f.filter(P.is_listed(p) & (F.col("length") > 0)).select(
        "path", "length", F.sha2("content", 256).alias("digest"),
        F.when(p.startswith(labelled_root(root)), P.parent_name(p)).alias("label_name"),
    )
    groups = keyed.groupBy("length", "digest").agg(
        F.min("path").alias("first_path"), F.count(F.lit(1)).alias("n_files"),
        F.countDistinct("label_name").alias("n_labels"), F.array_sort(F.collect_list("path")).alias("paths"),
    )
    return groups.filter(F.col("n_files") >= 2).select("first_path", "n_files", F.col("n_labels").cast("bigint"), "paths")


# ---------------------------------------------------------------- balance and split

def _balance(cands: DataFrame, key: str, label: str, seed: int, max_rows: int | None, max_labels: int | None,
             max_per_label: int | None) -> DataFrame:
    """Balanced sample: ``key, label, pos`` (see :func:`balanced_sample`)."""
    hashed = cands.select(key, label, seeded_hash(seed, "balance", key).alias("_h"))
    if max_rows is not None:
        # a top-k over the seeded order: the cap is the feature
        hashed = hashed.orderBy("_h", key).limit(max_rows)
    firsts = hashed.groupBy(label).agg(F.min(F.struct("_h", key)).alias("_first"), F.count(F.lit(1)).alias("_n"))
    # one row per class: rank classes by first appearance
    classes = firsts.select(label, "_n", (F.row_number().over(Window.orderBy("_first")) - 1).alias("_class_rank"))
    if max_labels is not None:
        classes = classes.filter(F.col("_class_rank") < max_labels)
    stats = classes.agg(F.min("_n").alias("k"), F.count(F.lit(1)).alias("n_classes")).first()
    if stats is None or stats["k"] is None:
        return hashed.limit(0).select(key, label, F.lit(0).cast("bigint").alias("pos"))
    k = int(stats["k"]) if max_per_label is None else min(int(stats["k"]), max_per_label)
    n_classes = int(stats["n_classes"])
    kept = hashed.join(classes.select(label, "_class_rank"), label)
    ranked = with_position(kept, ["_h", key], hash_prefix52(F.col("_h")), name="_rank", partition_by=[label])
    return ranked.filter(F.col("_rank") < k).select(
        key, label, (F.col("_rank") * n_classes + F.col("_class_rank")).cast("bigint").alias("pos")
    )


def balanced_sample(cands: DataFrame, key: str = "rel_path", label: str = "label_name", seed: int = SAMPLE_SEED,
                    max_rows: int | None = MAX_ROWS, max_labels: int | None = MAX_LABELS,
                    max_per_label: int | None = MAX_PER_LABEL) -> DataFrame:
    """Same number of rows from each kept class, in seeded random order.

    Order candidates by ``(md5('<seed>:balance:' || key), key)`` and keep the first
    ``max_rows``; keep the first ``max_labels`` classes by first appearance; ``k`` is
    ``max_per_label`` or the smallest kept class, whichever is smaller; each class keeps
    its first ``k`` rows.  ``pos`` interleaves the classes round-robin, so any prefix of
    ``pos`` stays balanced.  ``None`` lifts a cap.
    """
    return _balance(cands, key, label, seed, max_rows, max_labels, max_per_label)


def sample_candidates(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return labelled_files(spark, tables_dir, root).select("rel_path", "label_name")


def image_balanced_sample(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    out = balanced_sample(sample_candidates(spark, tables_dir, root))
    return out.select("rel_path", "label_name", F.col("pos").cast("int"))


def image_balanced_full(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return balanced_sample(sample_candidates(spark, tables_dir, root), max_rows=None, max_labels=None, max_per_label=None)


def split_sample(sample: DataFrame, parts=SPLIT) -> DataFrame:
    """Exact-size parts by ``pos``; ``pos`` runs 0..n-1 without gaps after balancing."""
    n = sample.count()
    ends = cut_points(n, [w for _, w in parts])
    expr = None
    for (name, _), end in zip(parts, ends):
        expr = F.when(F.col("pos") < end, name) if expr is None else expr.when(F.col("pos") < end, name)
    return sample.withColumn("split", expr.otherwise(parts[-1][0]))


def image_weighted_split(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return split_sample(image_balanced_sample(spark, tables_dir, root)).select("rel_path", "label_name", "split")


def image_split_counts(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return image_weighted_split(spark, tables_dir, root).groupBy("split", "label_name").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- pixels

def resized(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT, keep=("path", "rel_path")) -> DataFrame:
    return P.resize_rows(listed_with_content(spark, tables_dir, root), list(keep), SIZE, SIZE)


def image_resize(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Every decodable photo as 100 x 100 B, G, R bytes (height, width, channels of the result)."""
    return resized(spark, tables_dir, root).select(
        "path", F.lit(SIZE).alias("height"), F.lit(SIZE).alias("width"), F.lit(CHANNELS).alias("n_channels"), "data"
    )


def to_tensors(images: DataFrame, finish: Callable[[PX.np.ndarray], PX.np.ndarray] | None = None) -> DataFrame:
    """``path, features``: channel-first floats of each resized image, after ``finish`` if that is given."""

    def kernel(row):
        tensor = PX.channel_first(P.image_array(row["data"], SIZE, SIZE, CHANNELS))
        yield {"path": row["path"], "features": finish(tensor) if finish else tensor}

    return P.map_images(images, kernel, "path string, features array<float>", ["path", "data"])


def image_to_tensors(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    tensors = to_tensors(image_resize(spark, tables_dir, root))
    return tensors.select("path", "features", F.array(*[F.lit(v) for v in (CHANNELS, SIZE, SIZE)]).alias("shape"))


def flip_mode(seed: int, key: str = "rel_path") -> F.Column:
    return F.floor(uniform(seed, "flip", key) * 4).cast("int")


def _flip_kernel(row):
    img = P.image_array(row["data"])
    yield {"path": row["path"], "mode": row["mode"], "data": PX.flip(img, row["mode"]).tobytes()}


def image_flip(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    images = resized(spark, tables_dir, root).withColumn("mode", flip_mode(FLIP_SEEDS[0]))
    return P.map_images(images, _flip_kernel, "path string, mode int, data binary", ["path", "mode", "data"])


def warp_moves(seed: int = WARP_SEED, delta: float = WARP_DELTA, key: str = "rel_path") -> F.Column:
    """Eight corner offsets ``delta * (2u - 1)``: x then y for each corner, from seeded draws."""
    return F.array(*[(F.lit(delta) * (uniform(seed, f"warp{i}", key) * 2 - 1)) for i in range(8)])


def _warp_kernel(row):
    img = P.image_array(row["data"])
    moves = PX.np.asarray(row["moves"], dtype=PX.np.float64).reshape(4, 2)
    yield {"path": row["path"], "moves": row["moves"], "data": PX.warp_perspective(img, moves).tobytes()}


def image_warp(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    images = resized(spark, tables_dir, root).withColumn("moves", warp_moves())
    return P.map_images(images, _warp_kernel, "path string, moves array<double>, data binary", ["path", "moves", "data"])


def _ycrcb_kernel(row):
    yield {"path": row["path"], "data": PX.bgr_to_ycrcb(P.image_array(row["data"])).tobytes()}


def image_color_ycrcb(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return P.map_images(resized(spark, tables_dir, root), _ycrcb_kernel, "path string, data binary", ["path", "data"])


def scale_pixels(col: str = "features", lo: float = 0.0, hi: float = 1.0) -> F.Column:
    """``lo + v / 255 * (hi - lo)`` element-wise, for a column of stored tensors.

    Where tensors are made, :func:`canopy.operators.pixels.scale_pixels` does the same in much less time.
    """
    return F.transform(F.col(col), lambda v: (F.lit(lo) + v.cast("double") / 255.0 * (hi - lo)).cast("float"))


def image_scale_pixels(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Tensors of all photos with values from 0 to 1, scaled in the pass that makes them."""
    tensors = to_tensors(image_resize(spark, tables_dir, root), PX.scale_pixels)
    return tensors.select("path", F.col("features").alias("scaled"))


# ---------------------------------------------------------------- augmentation and model inputs

def augment(rows: DataFrame, key: str = "rel_path", keep: tuple[str, ...] = ()) -> DataFrame:
    """Original plus four variants for train rows (stages 1-4), the original only for test rows.

    Each variant starts from the original image.  ``rows`` carries ``key``, ``split``,
    ``content`` and the ``keep`` columns; decoding, resizing and all variants happen in
    one pass per row.  Undecodable files give no rows.
    """
    staged = rows.select(
        key, "split", *keep, "content",
        flip_mode(FLIP_SEEDS[0], key).alias("_flip1"), flip_mode(FLIP_SEEDS[1], key).alias("_flip2"),
        warp_moves(key=key).alias("_moves"),
    )
    keep_fields = [f for f in staged.schema.fields if f.name in (key, "split", *keep)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keep_fields)
    schema += ", stage int, transform string, data binary"

    def kernel(row):
        img = P.decode_png(row["content"])
        if img is None:
            return
        base = PX.resize_bilinear(PX.to_bgr(img), SIZE, SIZE)
        carry = {f.name: row[f.name] for f in keep_fields}
        yield {**carry, "stage": 0, "transform": "none", "data": base.tobytes()}
        if row["split"] != "train":
            return
        moves = PX.np.asarray(row["_moves"], dtype=PX.np.float64).reshape(4, 2)
        variants = {
            1: PX.flip(base, row["_flip1"]), 2: PX.warp_perspective(base, moves),
            3: PX.flip(base, row["_flip2"]), 4: PX.bgr_to_ycrcb(base),
        }
        for stage, transform in STAGES[1:]:
            yield {**carry, "stage": stage, "transform": transform, "data": variants[stage].tobytes()}

    return P.map_images(staged, kernel, schema, [f.name for f in keep_fields] + ["content", "_flip1", "_flip2", "_moves"])


def split_with_content(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """The balanced split (at most ``MAX_ROWS`` names, so it is broadcast) with the bytes of its files."""
    split = image_weighted_split(spark, tables_dir, root)
    content = listed_with_content(spark, tables_dir, root).select("rel_path", "content")
    return content.join(F.broadcast(split), "rel_path").select(*split.columns, "content")


def image_augment(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "image_augment")
    table = augment(split_with_content(spark, tables_dir, root))
    P.write_pixels(table.select("rel_path", "split", "stage", "transform", "data"), f"{out}/augmented")
    return spark.read.parquet(f"{out}/augmented")


def _input_kernel(row):
    img = P.decode_png(row["content"])
    if img is not None:
        base = PX.resize_bilinear(PX.to_bgr(img), SIZE, SIZE)
        yield {"path": row["path"], "label": row["label"], "label_name": row["label_name"],
               "features": PX.scale_pixels(PX.channel_first(base))}


def model_inputs(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Scaled inputs of every decodable listed photo with its class index.

    Labels are attached to the files, before one pass turns their bytes into tensors.
    """
    listed = listed_with_content(spark, tables_dir, root)
    p = F.col("path")
    named = listed.withColumn("label_name", F.when(p.startswith(labelled_root(root)), P.parent_name(p)))
    labelled = P.index_labels(named, image_label_index(spark, tables_dir, root))
    return P.map_images(labelled, _input_kernel, "path string, label int, label_name string, features array<float>",
                        ["path", "label", "label_name", "content"])


def image_model_inputs(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "image_model_inputs")
    P.write_pixels(model_inputs(spark, tables_dir, root), f"{out}/inputs")
    inputs = spark.read.parquet(f"{out}/inputs")
    # what was listed but gave no input did not decode; only paths are read again
    failed = image_list_files(spark, tables_dir, root).select("path").join(inputs.select("path"), "path", "left_anti")
    failed.write.mode("errorifexists").parquet(f"{out}/undecodable")
    return inputs


def training_set(spark: SparkSession, tables_dir: str, out_dir: str, root: str = STORE_ROOT) -> dict:
    """Whole preparation job: writes vocabulary, training table and undecodable sampled files.

    Returns the written paths and the size of the test split.
    """
    vocab = image_label_index(spark, tables_dir, root)
    vocab.write.mode("errorifexists").parquet(f"{out_dir}/vocabulary")
    vocab = spark.read.parquet(f"{out_dir}/vocabulary")
    split = split_with_content(spark, tables_dir, root)
    labelled = P.index_labels(split, vocab)
    table = augment(labelled, keep=("label", "label_name"))
    scaled = P.map_images(
        table.withColumn("path", F.col("rel_path")),
        lambda row: iter([{**{k: row[k] for k in ("rel_path", "label", "label_name", "split", "stage")},
                           "features": PX.scale_pixels(PX.channel_first(P.image_array(row["data"])))}]),
        "rel_path string, label int, label_name string, split string, stage int, features array<float>",
        ["rel_path", "label", "label_name", "split", "stage", "data"],
    )
    P.write_pixels(scaled, f"{out_dir}/training")
    failed = P.decoded_info(split.withColumn("path", F.col("rel_path")).select("path", "content")).filter(~F.col("valid"))
    failed.select(F.col("path").alias("rel_path")).write.mode("errorifexists").parquet(f"{out_dir}/undecodable")
    n_test = spark.read.parquet(f"{out_dir}/training").filter((F.col("split") == "test") & (F.col("stage") == 0)).count()
    print(f"test split: {n_test} photos")
    return {"vocabulary": f"{out_dir}/vocabulary", "training": f"{out_dir}/training",
            "undecodable": f"{out_dir}/undecodable", "n_test": n_test}


def image_training_set(spark: SparkSession, tables_dir: str, root: str = STORE_ROOT, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "image_training_set")
    written = training_set(spark, tables_dir, out, root)
    table = spark.read.parquet(written["training"])
    return table.select("rel_path", "label", "label_name", "split", "stage", F.size("features").cast("int").alias("n_features"))
