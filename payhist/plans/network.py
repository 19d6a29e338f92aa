"""Client network jobs: checkpoint check, embeddings, bulk scoring, pretraining, fine-tuning, ablations.

Each public function takes ``(spark, data_dir)``; ``data_dir`` holds the
payment tables and the stored ``model_weights`` checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist import columns as C
from payhist.network import model as N
from payhist.operators import features as Fe
from payhist.operators import metrics as M
from payhist.operators import network as Net
from payhist.operators import sequences as S
from payhist.plans.evaluation import labelled_predictions
from payhist.plans.preparation import prepared_rows
from payhist.plans.sequences import MASK_PROB, SEED, build_samples, read_samples, write_samples
from payhist.session import work_path
from payhist.sources import tables
from payhist.sources.literals import literal_frame

CONFIG = N.NetworkConfig()
PRETRAIN_EPOCHS = 2
PRETRAIN_LR = 1e-3
FINETUNE_EPOCHS = 5
FINETUNE_LR = 1e-4
BATCH_SIZE = 32


def stored_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.model_weights(spark, data_dir)


def checkpoint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expected tensor (and any unexpected stored one): present, and shape as configured."""
    return Net.checkpoint_report(stored_weights(spark, data_dir), CONFIG)


def _stored_params(spark: SparkSession, data_dir: str) -> dict:
    params, _ = Net.load_checkpoint(stored_weights(spark, data_dir), CONFIG)
    return params


def _train_samples(spark: SparkSession, data_dir: str, padded: bool = False) -> DataFrame:
    return build_samples(spark, data_dir, padded=padded).where(F.col(C.SPLIT) == "train")


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train client and real position: projected event features plus the position's learned row.

    The 64 x 20 projection runs on executors over Arrow batches (weights
    broadcast, bounded by the configuration); the position rows (at most the
    configured 100) are a broadcast join on the position, added element-wise.
    """
    w = stored_weights(spark, data_dir)
    params = _stored_params(spark, data_dir)
    d = CONFIG.width
    positions = w.where(F.col("tensor") == "event.position_embedding").select(
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(CONFIG.positions - 1)),
                                 lambda p: F.slice(F.col("values").cast("array<double>"), p * d + 1, d)))
        .alias("pos", "prow"))
    samples = _train_samples(spark, data_dir)
    events = samples.select(C.CLIENT, "seq_len", F.posexplode("events").alias("pos", "e")).where(
        F.col("pos") < F.col("seq_len")).select(C.CLIENT, F.col("pos").cast("int").alias("pos"), "e")
    projected = Net.project_events(events, params, "e", "proj")
    joined = projected.join(F.broadcast(positions), "pos")
    vector = F.zip_with("proj", "prow", lambda a, b: a + b)
    return joined.select(C.CLIENT, "pos", vector.alias("vector"))


def embed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 64-wide profile embedding per train client from the stored checkpoint."""
    train = prepared_rows(spark, data_dir).where(F.col(C.SPLIT) == "train")
    profiles = S.client_profiles(train, Fe.feature_stats(train, C.PROFILE_NUMERIC))
    return Net.apply_network(profiles, _stored_params(spark, data_dir), CONFIG, "profile",
                             [C.CLIENT])


def embed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and split: contextual vectors of its real events and their mean."""
    return Net.apply_network(build_samples(spark, data_dir, padded=False), _stored_params(spark, data_dir), CONFIG,
                             "sequence",
                             [C.SPLIT, C.CLIENT, "seq_len"])


def embed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and split: the fused 64-wide embedding."""
    return Net.apply_network(build_samples(spark, data_dir, padded=False), _stored_params(spark, data_dir), CONFIG,
                             "client",
                             [C.SPLIT, C.CLIENT])


def score_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and split: two logits, the fraud probability, and the label, with dropout off."""
    return Net.apply_network(build_samples(spark, data_dir, padded=False), _stored_params(spark, data_dir), CONFIG,
                             "score",
                             [C.SPLIT, C.CLIENT, "label"])


def score_clients_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per split of the stored checkpoint's client fraud scores, with the client count.

    The starting point that pretraining and fine-tuning must improve on, ranked
    by fraud probability as theirs is.
    """
    aucs = M.roc_auc(score_clients(spark, data_dir).withColumnRenamed("label", C.LABEL), by=[C.SPLIT])
    return aucs.select(C.SPLIT, (F.col("n_pos") + F.col("n_neg")).alias("n_clients"), "auc")


def reconstruct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per masked train client: predicted features at every position, beside the mask and length."""
    masked = S.mask_events(_train_samples(spark, data_dir), MASK_PROB, SEED, 0)
    return Net.apply_network(masked, _stored_params(spark, data_dir), CONFIG, "reconstruct",
                             [C.CLIENT, "seq_len", "mask"], events_col="masked")


# ---- training jobs --------------------------------------------------------------------------------

def _batching(train: DataFrame, batch_size: int = BATCH_SIZE) -> Callable[[DataFrame, int], DataFrame]:
    """Adds the ``batch`` of each client of ``train`` in a given epoch; the clients are counted once."""
    n = F.lit(S.batch_count(train, batch_size).first()["n_batches"])
    return lambda rows, epoch: rows.withColumn("batch", S.batch_of(F.col(C.CLIENT), F.lit(epoch), n, SEED))


def pretrain(spark: SparkSession, samples_base: str, start: dict, work: str, epochs: int = PRETRAIN_EPOCHS,
             lr: float = PRETRAIN_LR, batch_size: int = BATCH_SIZE, sync: str = "epoch", tasks: int | None = None):
    """Masked-event pretraining on the train samples; returns weights and per-step losses.

    ``batch_size`` is the number of clients per optimizer step (about that
    many; batches come from a hash).  By default an epoch is one Spark job
    whose tasks' weights are averaged; ``sync="step"`` takes all steps one after
    another, which takes time in proportion to the clients on any cluster.
    """
    train = read_samples(spark, samples_base, "train", padded=False)
    batched = _batching(train, batch_size)

    def epoch_table(e: int) -> DataFrame:
        return batched(S.mask_events(train, MASK_PROB, SEED, e), e)

    return Net.train(spark, epoch_table, dict(start), CONFIG, "pretrain", epochs, lr, work, sync=sync, tasks=tasks)


def finetune(spark: SparkSession, samples_base: str, start: dict, work: str, epochs: int = FINETUNE_EPOCHS,
             lr: float = FINETUNE_LR, variant: str = "full", batch_size: int = BATCH_SIZE, sync: str = "epoch",
             tasks: int | None = None, cfg: N.NetworkConfig = CONFIG):
    """Classification of the train samples by their label; ``variant`` zeroes the events or the profile.

    ``sync`` and ``tasks`` choose the training loop as for :func:`pretrain`.
    """
    train = ablate(read_samples(spark, samples_base, "train", padded=False), variant)
    batched = _batching(train, batch_size)

    def epoch_table(e: int) -> DataFrame:
        return batched(train, e)

    return Net.train(spark, epoch_table, dict(start), cfg, "finetune", epochs, lr, work, sync=sync, tasks=tasks)


def ablate(samples: DataFrame, variant: str) -> DataFrame:
    """Zero one input stream: ``profile_only`` zeroes events (keeping seq_len), ``events_only`` the profile."""
    if variant in ("full", "no_pretraining"):
        return samples
    if variant == "profile_only":
        zeros = F.array_repeat(F.lit(0.0).cast("float"), CONFIG.event_dim)
        return samples.withColumn("events", F.transform("events", lambda e: zeros))
    if variant == "events_only":
        return samples.withColumn("x_num", F.array_repeat(F.lit(0.0).cast("float"), CONFIG.n_num)).withColumn(
            "x_cat", F.array_repeat(F.lit(0).cast("bigint"), len(CONFIG.cat_tables)))
    raise ValueError(f"unknown variant {variant!r}")


def holdout_auc(spark: SparkSession, samples_base: str, params: dict, variant: str = "full",
                splits=("val", "test")) -> DataFrame:
    """Exact AUC of client fraud probabilities on each holdout split; a split without clients has 0 of them and no AUC."""
    held = ablate(read_samples(spark, samples_base, padded=False).where(F.col(C.SPLIT).isin(list(splits))), variant)
    scored = Net.apply_network(held, params, CONFIG, "score", [C.SPLIT, C.CLIENT, "label"])
    aucs = M.roc_auc(scored.withColumnRenamed("label", C.LABEL), by=[C.SPLIT])
    names = literal_frame(spark, [(s,) for s in splits], f"{C.SPLIT} string")
    return names.join(aucs, C.SPLIT, "left").select(
        C.SPLIT, F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_clients"), "auc")


def masked_event_pretraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole pretraining job: build and write samples, pretrain from the stored checkpoint, save the result."""
    samples_base = work_path(spark, "samples")
    write_samples(build_samples(spark, data_dir, padded=False), samples_base)
    start = _stored_params(spark, data_dir)
    params, _ = pretrain(spark, samples_base, start, work_path(spark, "pretrain"))
    path = Net.save_checkpoint(spark, params, CONFIG, work_path(spark, "pretrained-checkpoint"))
    return spark.read.parquet(path)


def finetune_fraud_classifier(spark: SparkSession, data_dir: str, pretrained: bool = True) -> DataFrame:
    """Whole fine-tuning job: start from the pretrained checkpoint (or the stored one), tune, report holdout AUC."""
    samples_base = work_path(spark, "samples")
    write_samples(build_samples(spark, data_dir, padded=False), samples_base)
    start = _stored_params(spark, data_dir)
    if pretrained:
        start, _ = pretrain(spark, samples_base, start, work_path(spark, "pretrain"))
    params, _ = finetune(spark, samples_base, start, work_path(spark, "finetune"))
    Net.save_checkpoint(spark, params, CONFIG, work_path(spark, "finetuned-checkpoint"))
    return holdout_auc(spark, samples_base, params)


def finetune_fraud_classifier_averaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of two fine-tunings from the same pretrained weights: one steps batch by batch, one averages weights each epoch.

    The difference is what the cheaper averaging costs on the same test clients.
    """
    samples_base = work_path(spark, "samples")
    write_samples(build_samples(spark, data_dir, padded=False), samples_base)
    start, _ = pretrain(spark, samples_base, _stored_params(spark, data_dir), work_path(spark, "pretrain"))
    train = read_samples(spark, samples_base, "train", padded=False)
    groups = Net.averaging_groups(_batching(train)(train, 0), least=2)
    rows = []
    for name, sync, tasks in (("batch", "step", None), ("epoch", "epoch", groups)):
        params, _ = finetune(spark, samples_base, start, work_path(spark, f"finetune-{name}"), sync=sync, tasks=tasks)
        held = holdout_auc(spark, samples_base, params, splits=("test",)).first()
        rows.append((name, held["n_clients"], held["auc"]))
    return literal_frame(spark, rows, "sync string, n_clients bigint, test_auc double")


def finetune_saved_checkpoint(spark: SparkSession, data_dir: str, checkpoint: str) -> DataFrame:
    """Fine-tune from the checkpoint saved at ``checkpoint``, save the result, and score every val and test client with it.

    ``split, ClientID, label, score``, with the fraud probability as ``score``.
    """
    start, cfg = Net.open_checkpoint(spark, checkpoint)
    samples_base = work_path(spark, "samples")
    write_samples(build_samples(spark, data_dir, padded=False), samples_base)
    params, _ = finetune(spark, samples_base, start, work_path(spark, "finetune"), cfg=cfg)
    tuned, cfg = Net.open_checkpoint(spark, Net.save_checkpoint(spark, params, cfg, work_path(spark, "finetuned-checkpoint")))
    held = read_samples(spark, samples_base, padded=False).where(F.col(C.SPLIT) != "train")
    return Net.apply_network(held, tuned, cfg, "score", [C.SPLIT, C.CLIENT, "label"]).select(C.SPLIT, C.CLIENT, "label", "score")


def churn_labels(samples: DataFrame) -> DataFrame:
    """Train and val samples whose label is 1 if the client has no payment in the next split, else 0."""
    later = samples.select(F.when(F.col(C.SPLIT) == "val", "train").when(F.col(C.SPLIT) == "test", "val").alias(C.SPLIT),
                           C.CLIENT, F.lit(0).alias("_back")).where(F.col(C.SPLIT).isNotNull())
    rows = samples.where(F.col(C.SPLIT) != "test").join(later, [C.SPLIT, C.CLIENT], "left")
    return rows.withColumn("label", F.coalesce("_back", F.lit(1))).select(samples.columns)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of each val client: ``ClientID, churned, score``.

    The pretrained client network learns which train clients make no payment in
    val; test payments only decide the ``churned`` column.  Prints the AUC.
    """
    samples_base, labelled_base = work_path(spark, "samples"), work_path(spark, "churn-samples")
    write_samples(build_samples(spark, data_dir, padded=False), samples_base)
    write_samples(churn_labels(read_samples(spark, samples_base, padded=False)), labelled_base)
    start, _ = pretrain(spark, samples_base, _stored_params(spark, data_dir), work_path(spark, "pretrain"))
    params, _ = finetune(spark, labelled_base, start, work_path(spark, "churn"))
    Net.save_checkpoint(spark, params, CONFIG, work_path(spark, "churn-checkpoint"))
    print(f"churn AUC on val clients: {holdout_auc(spark, labelled_base, params, splits=('val',)).first()['auc']}")
    return Net.apply_network(read_samples(spark, labelled_base, "val", padded=False), params, CONFIG, "score", [C.CLIENT, "label"]).select(
        C.CLIENT, F.col("label").alias("churned"), "score")


def compare_on_same_clients(clients: DataFrame, scores: DataFrame, splits=("val", "test")) -> DataFrame:
    """``model, split, n_clients, n_fraud, auc, f1`` over the clients that every model scored.

    ``clients`` has ``split, ClientID, label``; ``scores`` one ``score`` for each ``model`` and client.
    """
    models = scores.select("model").distinct()
    complete = scores.groupBy(C.SPLIT, C.CLIENT).agg(F.count(F.lit(1)).alias("_models")).where(
        F.col("_models") == models.agg(F.count(F.lit(1))).scalar())
    shared = clients.join(complete.drop("_models"), [C.SPLIT, C.CLIENT]).withColumnRenamed("label", C.LABEL)
    rows = scores.join(shared, [C.SPLIT, C.CLIENT])
    found = M.roc_auc(rows).join(M.threshold_metrics(rows).select("model", C.SPLIT, "f1"), ["model", C.SPLIT])
    # Every model has a row for each split, also without clients.
    every = models.withColumn(C.SPLIT, F.explode(F.array(*map(F.lit, splits))))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return every.join(found, ["model", C.SPLIT], "left").select(
        "model", C.SPLIT, count(F.col("n_pos") + F.col("n_neg")).alias("n_clients"), count(F.col("n_pos")).alias("n_fraud"), "auc", "f1")


def same_client_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and F1 of the payment models and the fine-tuned client network on the same holdout clients and labels.

    A payment model scores a client by its latest payment in the split, which also gives the label.
    """
    samples_base = work_path(spark, "samples")
    write_samples(build_samples(spark, data_dir, padded=False), samples_base)
    start, _ = pretrain(spark, samples_base, _stored_params(spark, data_dir), work_path(spark, "pretrain"))
    params, _ = finetune(spark, samples_base, start, work_path(spark, "finetune"))
    held = read_samples(spark, samples_base, padded=False).where(F.col(C.SPLIT) != "train")
    network = Net.apply_network(held, params, CONFIG, "score", [C.SPLIT, C.CLIENT]).select(
        F.lit("client_network").alias("model"), C.SPLIT, C.CLIENT, "score")
    latest = prepared_rows(spark, data_dir).groupBy(C.SPLIT, C.CLIENT).agg(
        F.max(F.struct(C.TIME, C.TRANSACTION_ID))[C.TRANSACTION_ID].alias(C.TRANSACTION_ID))
    payments = labelled_predictions(spark, data_dir).select("model", C.TRANSACTION_ID, "score").join(latest, C.TRANSACTION_ID).where(
        F.col(C.SPLIT) != "train").select("model", C.SPLIT, C.CLIENT, "score")
    return compare_on_same_clients(held.select(C.SPLIT, C.CLIENT, "label"), payments.unionByName(network))


def ablation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of the full model, profile only, events only, and no pretraining - all measured.

    The variants do not depend on one another and are tuned at the same time,
    so that one's short jobs between epochs leave no cores idle.
    """
    samples_base = work_path(spark, "samples")
    write_samples(build_samples(spark, data_dir, padded=False), samples_base)
    stored = _stored_params(spark, data_dir)
    pre, _ = pretrain(spark, samples_base, stored, work_path(spark, "pretrain"))
    starts = {"full": pre, "profile_only": pre, "events_only": pre, "no_pretraining": stored}

    def val_auc(variant: str) -> tuple[str, float | None]:
        params, _ = finetune(spark, samples_base, starts[variant], work_path(spark, f"finetune-{variant}"), variant=variant)
        return variant, holdout_auc(spark, samples_base, params, variant, splits=("val",)).first()["auc"]

    with ThreadPoolExecutor(len(starts)) as pool:
        # Each thread gets its own copy of the session's job properties.
        running = [pool.submit(inheritable_thread_target(spark)(val_auc), variant) for variant in starts]
        rows = [r.result() for r in running]
    return literal_frame(spark, rows, "variant string, val_auc double")
