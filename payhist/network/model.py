"""The client network as NumPy kernels.

Two encoders feed one fused client vector:

* profile: the profile numerics followed by one embedding row per category
  code, then Linear, ReLU, Linear;
* events: a linear projection of each event plus a learned position row,
  then post-norm Transformer encoder layers (multi-head self-attention with
  padded keys masked, ReLU feed-forward, LayerNorm after each residual),
  mean-pooled over real events.

Fusion concatenates both 64-vectors and applies Linear, ReLU, Linear; a
linear head gives two class logits, and a per-event linear head reconstructs
event features for masked-event pretraining.  Dropout is not applied.

The functions work on batches of clients (leading axis) in float64 and are
called inside Arrow batches on executors; ``backward_*`` return gradient
*sums* so that partial results from many tasks add up exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LN_EPS = 1e-5
MASKED_SCORE = -1e30


@dataclass(frozen=True)
class NetworkConfig:
    """Sizes of the client network."""

    n_num: int = 5
    cat_tables: tuple = ((100, 8), (100, 8), (100, 8))
    event_dim: int = 20
    width: int = 64
    layers: int = 3
    heads: int = 4
    ff_width: int = 256
    positions: int = 100
    classes: int = 2
    profile_hidden: int = 128
    fusion_hidden: int = 128

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Tensor names and shapes (linear weights are output x input), in checkpoint order."""
        d = self.width
        s: dict[str, tuple[int, ...]] = {}
        for i, (n, k) in enumerate(self.cat_tables):
            s[f"profile.cat_embedding.{i}"] = (n, k)
        prof_in = self.n_num + sum(k for _, k in self.cat_tables)
        s["profile.mlp.0.weight"] = (self.profile_hidden, prof_in)
        s["profile.mlp.0.bias"] = (self.profile_hidden,)
        s["profile.mlp.3.weight"] = (d, self.profile_hidden)
        s["profile.mlp.3.bias"] = (d,)
        s["event.input.weight"] = (d, self.event_dim)
        s["event.input.bias"] = (d,)
        s["event.position_embedding"] = (self.positions, d)
        for l in range(self.layers):
            p = f"event.layers.{l}."
            s[p + "self_attn.in_proj_weight"] = (3 * d, d)
            s[p + "self_attn.in_proj_bias"] = (3 * d,)
            s[p + "self_attn.out_proj.weight"] = (d, d)
            s[p + "self_attn.out_proj.bias"] = (d,)
            s[p + "linear1.weight"] = (self.ff_width, d)
            s[p + "linear1.bias"] = (self.ff_width,)
            s[p + "linear2.weight"] = (d, self.ff_width)
            s[p + "linear2.bias"] = (d,)
            for n in ("norm1", "norm2"):
                s[p + n + ".weight"] = (d,)
                s[p + n + ".bias"] = (d,)
        s["fusion.0.weight"] = (self.fusion_hidden, 2 * d)
        s["fusion.0.bias"] = (self.fusion_hidden,)
        s["fusion.3.weight"] = (d, self.fusion_hidden)
        s["fusion.3.bias"] = (d,)
        s["classifier.weight"] = (self.classes, d)
        s["classifier.bias"] = (self.classes,)
        s["reconstruction.weight"] = (self.event_dim, d)
        s["reconstruction.bias"] = (self.event_dim,)
        return s

    def n_parameters(self) -> int:
        return int(sum(np.prod(v) for v in self.shapes().values()))


# Parameters that each training objective updates.
def pretrain_params(cfg: NetworkConfig) -> list[str]:
    return [n for n in cfg.shapes() if n.startswith("event.") or n.startswith("reconstruction.")]


def finetune_params(cfg: NetworkConfig) -> list[str]:
    return [n for n in cfg.shapes() if not n.startswith("reconstruction.")]


def init_params(cfg: NetworkConfig, seed: int = 0) -> dict[str, np.ndarray]:
    """Fresh weights: embeddings standard normal, linear layers uniform within 1/sqrt(fan_in), norms (1, 0)."""
    rng = np.random.default_rng(seed)
    out = {}
    for name, shape in cfg.shapes().items():
        if "cat_embedding" in name or name.endswith("position_embedding"):
            out[name] = rng.standard_normal(shape)
        elif ".norm" in name:
            out[name] = np.ones(shape) if name.endswith("weight") else np.zeros(shape)
        else:
            wname = name[: -len("bias")] + "weight" if name.endswith("bias") else name
            wshape = cfg.shapes()[wname] if wname in cfg.shapes() else shape
            fan_in = wshape[1] if len(wshape) == 2 else shape[-1]
            if "in_proj" in name:
                fan_in = cfg.width
            bound = 1.0 / np.sqrt(fan_in)
            out[name] = rng.uniform(-bound, bound, shape)
    return out


# ---- layers ------------------------------------------------------------------------------------

def _linear(x, w, b):
    y = x @ w.T
    y += b
    return y


def _add(g, name, value):
    g[name] = g[name] + value if name in g else value


def _linear_grads(x, dy, g, wname, bname):
    """Accumulate weight and bias gradient sums of ``y = x W^T + b``."""
    x2 = x.reshape(-1, x.shape[-1])
    d2 = dy.reshape(-1, dy.shape[-1])
    _add(g, wname, d2.T @ x2)
    _add(g, bname, d2.sum(axis=0))


def _ln_fwd(x, gamma, beta):
    n = x.shape[-1]
    xh = x - x.sum(-1, keepdims=True) / n
    rstd = 1.0 / np.sqrt(np.einsum("...i,...i->...", xh, xh)[..., None] / n + LN_EPS)
    xh *= rstd
    y = xh * gamma
    y += beta
    return y, (xh, rstd)


def _ln_bwd(dy, cache, gamma, g, prefix):
    xh, rstd = cache
    n = xh.shape[-1]
    _add(g, prefix + ".weight", np.einsum("ri,ri->i", dy.reshape(-1, n), xh.reshape(-1, n)))
    _add(g, prefix + ".bias", dy.reshape(-1, n).sum(0))
    dx = dy * gamma
    along = np.einsum("...i,...i->...", dx, xh)[..., None] / n
    dx -= dx.sum(-1, keepdims=True) / n
    dx -= xh * along
    dx *= rstd
    return dx


def _softmax(s):
    e = s - s.max(-1, keepdims=True)
    np.exp(e, out=e)
    e /= e.sum(-1, keepdims=True)
    return e


def _attn_fwd(x, groups, P, prefix, heads, wanted=slice(None)):
    """Multi-head self-attention within each client of ``groups`` (see :func:`attention_groups`) over event rows ``x``.

    Returns the output of the ``wanted`` rows.
    """
    d = x.shape[1]
    dh = d // heads
    qkv = _linear(x, P[prefix + "in_proj_weight"], P[prefix + "in_proj_bias"])
    o = np.empty_like(x)
    kept = []
    for rows, pad, own in groups:
        b, L = rows.shape
        q, k, v = qkv[rows].reshape(b, L, 3, heads, dh).transpose(2, 0, 3, 1, 4)
        k, v = k[:, :, :pad.shape[1]], v[:, :, :pad.shape[1]]
        s = q @ k.transpose(0, 1, 3, 2)
        s /= np.sqrt(dh)
        s += np.where(pad, MASKED_SCORE, 0.0)[:, None, None, :]
        a = _softmax(s)
        o[rows[own]] = (a @ v).transpose(0, 2, 1, 3).reshape(b, L, d)[own]
        kept.append((q, k, v, a))
    o = o[wanted]
    y = _linear(o, P[prefix + "out_proj.weight"], P[prefix + "out_proj.bias"])
    return y, (x, groups, kept, o, wanted)


def _attn_bwd(dy, cache, P, prefix, heads, g):
    x, groups, kept, o, wanted = cache
    d = x.shape[1]
    dh = d // heads
    _linear_grads(o, dy, g, prefix + "out_proj.weight", prefix + "out_proj.bias")
    do_rows = np.zeros_like(x)
    do_rows[wanted] = dy @ P[prefix + "out_proj.weight"]
    dqkv = np.empty((len(x), 3 * d))
    for (rows, _, own), (q, k, v, a) in zip(groups, kept):
        b, L = rows.shape
        do = (do_rows[rows] * own[..., None]).reshape(b, L, heads, dh).transpose(0, 2, 1, 3)
        dv = a.transpose(0, 1, 3, 2) @ do
        ds = do @ v.transpose(0, 1, 3, 2)
        ds -= (ds * a).sum(-1, keepdims=True)
        ds *= a
        ds /= np.sqrt(dh)
        parts = np.stack([ds @ k, ds.transpose(0, 1, 3, 2) @ q, dv])
        dqkv[rows[own]] = parts.transpose(1, 3, 0, 2, 4).reshape(b, L, 3 * d)[own]
    _linear_grads(x, dqkv, g, prefix + "in_proj_weight", prefix + "in_proj_bias")
    return dqkv @ P[prefix + "in_proj_weight"]


def _layer_fwd(x, groups, P, l, heads, wanted=slice(None)):
    """One encoder layer; what follows attention is computed for the ``wanted`` rows only."""
    p = f"event.layers.{l}."
    sa, ca = _attn_fwd(x, groups, P, p + "self_attn.", heads, wanted)
    sa += x[wanted]
    y1, c1 = _ln_fwd(sa, P[p + "norm1.weight"], P[p + "norm1.bias"])
    r = _linear(y1, P[p + "linear1.weight"], P[p + "linear1.bias"])
    np.maximum(r, 0.0, out=r)
    f2 = _linear(r, P[p + "linear2.weight"], P[p + "linear2.bias"])
    f2 += y1
    y2, c2 = _ln_fwd(f2, P[p + "norm2.weight"], P[p + "norm2.bias"])
    return y2, (ca, c1, y1, r, c2)


def _layer_bwd(dy2, cache, P, l, heads, g):
    p = f"event.layers.{l}."
    ca, c1, y1, r, c2 = cache
    dh2 = _ln_bwd(dy2, c2, P[p + "norm2.weight"], g, p + "norm2")
    _linear_grads(r, dh2, g, p + "linear2.weight", p + "linear2.bias")
    dr = dh2 @ P[p + "linear2.weight"]
    dr *= r > 0
    _linear_grads(y1, dr, g, p + "linear1.weight", p + "linear1.bias")
    dh2 += dr @ P[p + "linear1.weight"]
    dh1 = _ln_bwd(dh2, c1, P[p + "norm1.weight"], g, p + "norm1")
    dx = _attn_bwd(dh1, ca, P, p + "self_attn.", heads, g)
    dx[ca[-1]] += dh1
    return dx


# ---- encoders ----------------------------------------------------------------------------------

def padding(seq_len, L):
    """(B, L) booleans, true at padded positions."""
    return np.arange(L)[None, :] >= np.asarray(seq_len)[:, None]


def attention_groups(seq_len):
    """Clients of similar history length, whose events attend to one another in one step.

    Event rows of all clients follow one another.  Each group has the row
    numbers ``(clients, positions)``, the padded keys and the entries that are rows.
    """
    order = np.argsort(seq_len, kind="stable")
    order = order[seq_len[order] > 0]
    first, groups = np.cumsum(seq_len) - seq_len, []
    while len(order):
        n = np.searchsorted(seq_len[order], 1.5 * seq_len[order[0]] + 2, side="right")
        some, order = order[:n], order[n:]
        L = seq_len[some[-1]]
        pad = padding(seq_len[some], L)
        groups.append((first[some][:, None] + np.where(pad, 0, np.arange(L)), pad, ~pad))
    return groups


def _encode_rows(events, at, groups, P, cfg: NetworkConfig, wanted=slice(None)):
    """Contextual vectors of the ``wanted`` events among those at ``at`` (B, L), one row for each, and the layers' caches."""
    x = _linear(events[at], P["event.input.weight"], P["event.input.bias"]) + P["event.position_embedding"][np.nonzero(at)[1]]
    caches = []
    for l in range(cfg.layers):
        x, c = _layer_fwd(x, groups, P, l, cfg.heads, wanted if l == cfg.layers - 1 else slice(None))
        caches.append(c)
    return x, caches


def encode_real_events(events, seq_len, P, cfg: NetworkConfig, wanted=None):
    """Contextual vectors of the real events alone, one row for each in client order, and a cache.

    Histories differ so much in length that most positions of a batch are
    padding; none of it is computed.  With ``wanted`` (B, L) only those real
    events have a row; the others are still attended to.
    """
    seq_len = np.minimum(np.asarray(seq_len, dtype=np.int64), events.shape[1])
    at = ~padding(seq_len, events.shape[1])
    x, caches = _encode_rows(events, at, attention_groups(seq_len), P, cfg, slice(None) if wanted is None else wanted[at])
    return x, (events, at, caches, seq_len)


def encode_events(events, seq_len, P, cfg: NetworkConfig):
    """Contextual event vectors ``(B, L, width)``, zero at padding, their masked mean ``(B, width)`` and a cache."""
    x, cache = encode_real_events(events, seq_len, P, cfg)
    _, at, _, seq_len = cache
    out = np.zeros((*at.shape, cfg.width))
    out[at] = x
    return out, out.sum(1) / np.maximum(seq_len, 1)[:, None], cache


def encode_events_bwd(d_rows, d_pooled, cache, P, cfg: NetworkConfig, g):
    """Gradient sums from those of the event rows, of the pooled vectors, or both."""
    events, at, caches, seq_len = cache
    dx = 0 if d_rows is None else d_rows
    if d_pooled is not None:
        dx = dx + np.repeat(d_pooled / np.maximum(seq_len, 1)[:, None], seq_len, axis=0)
    for l in reversed(range(cfg.layers)):
        dx = _layer_bwd(dx, caches[l], P, l, cfg.heads, g)
    _linear_grads(events[at], dx, g, "event.input.weight", "event.input.bias")
    by_position = np.zeros((*at.shape, cfg.width))
    by_position[at] = dx
    pe = np.zeros_like(P["event.position_embedding"])
    pe[:at.shape[1]] = by_position.sum(0)
    g["event.position_embedding"] = g.get("event.position_embedding", 0) + pe


def profile_input(x_num, x_cat, P, cfg: NetworkConfig):
    """The profile vector: numerics, then the embedding row of each category code."""
    parts = [x_num]
    for i in range(len(cfg.cat_tables)):
        parts.append(P[f"profile.cat_embedding.{i}"][x_cat[:, i]])
    return np.concatenate(parts, axis=1)


def encode_profile(x_num, x_cat, P, cfg: NetworkConfig):
    v = profile_input(x_num, x_cat, P, cfg)
    h0 = _linear(v, P["profile.mlp.0.weight"], P["profile.mlp.0.bias"])
    h = np.maximum(h0, 0.0)
    out = _linear(h, P["profile.mlp.3.weight"], P["profile.mlp.3.bias"])
    return out, (x_cat, v, h0, h)


def encode_profile_bwd(dout, cache, P, cfg: NetworkConfig, g):
    x_cat, v, h0, h = cache
    _linear_grads(h, dout, g, "profile.mlp.3.weight", "profile.mlp.3.bias")
    dh0 = (dout @ P["profile.mlp.3.weight"]) * (h0 > 0)
    _linear_grads(v, dh0, g, "profile.mlp.0.weight", "profile.mlp.0.bias")
    dv = dh0 @ P["profile.mlp.0.weight"]
    off = cfg.n_num
    for i, (n, k) in enumerate(cfg.cat_tables):
        name = f"profile.cat_embedding.{i}"
        acc = np.zeros((n, k)) if not isinstance(g.get(name), np.ndarray) else g[name]
        np.add.at(acc, x_cat[:, i], dv[:, off:off + k])
        g[name] = acc
        off += k


def fuse(profile, pooled, P):
    z = np.concatenate([profile, pooled], axis=1)
    u0 = _linear(z, P["fusion.0.weight"], P["fusion.0.bias"])
    u = np.maximum(u0, 0.0)
    return _linear(u, P["fusion.3.weight"], P["fusion.3.bias"]), (z, u0, u)


def fuse_bwd(dout, cache, P, g):
    z, u0, u = cache
    _linear_grads(u, dout, g, "fusion.3.weight", "fusion.3.bias")
    du0 = (dout @ P["fusion.3.weight"]) * (u0 > 0)
    _linear_grads(z, du0, g, "fusion.0.weight", "fusion.0.bias")
    dz = du0 @ P["fusion.0.weight"]
    d = dz.shape[1] // 2
    return dz[:, :d], dz[:, d:]


# ---- whole passes ------------------------------------------------------------------------------

def client_forward(x_num, x_cat, events, seq_len, P, cfg: NetworkConfig):
    """Profile, per-event, pooled and fused vectors and the class logits of a batch of clients."""
    prof, cp = encode_profile(x_num, x_cat, P, cfg)
    seq, pooled, ce = encode_events(events, seq_len, P, cfg)
    fused, cf = fuse(prof, pooled, P)
    logits = _linear(fused, P["classifier.weight"], P["classifier.bias"])
    return {"profile": prof, "sequence": seq, "pooled": pooled, "fused": fused, "logits": logits,
            "_caches": (cp, ce, cf)}


def reconstruct(events, seq_len, P, cfg: NetworkConfig):
    """Predicted event features at every position, from the per-event encoder outputs."""
    b, L = events.shape[:2]
    at = np.ones((b, L), dtype=bool)
    # Every position asks, but only real events are asked: the other keys would all have weight 0.
    keys = min(L, max(1, int(np.max(seq_len, initial=1))))
    group = (np.arange(b * L).reshape(b, L), padding(seq_len, keys), at)
    rows, _ = _encode_rows(events, at, [group], P, cfg)
    return _linear(rows, P["reconstruction.weight"], P["reconstruction.bias"]).reshape(b, L, -1)


def class_probability(logits):
    z = logits - logits.max(1, keepdims=True)
    e = np.exp(z)
    return e[:, 1] / e.sum(1)


def pretrain_grads(masked, target, mask, seq_len, P, cfg: NetworkConfig):
    """Squared-error sum over masked positions and all features, masked-position count, gradient sums.

    Clients without a masked event add nothing to any of them and are left out.
    """
    mask = mask & ~padding(seq_len, mask.shape[1])
    some = mask.any(1)
    masked, target, mask, seq_len = masked[some], target[some], mask[some], np.asarray(seq_len)[some]
    seq, ce = encode_real_events(masked, seq_len, P, cfg, mask)
    diff = _linear(seq, P["reconstruction.weight"], P["reconstruction.bias"]) - target[mask]
    sse = float((diff * diff).sum())
    g: dict[str, np.ndarray] = {}
    dpred = 2.0 * diff
    _linear_grads(seq, dpred, g, "reconstruction.weight", "reconstruction.bias")
    encode_events_bwd(dpred @ P["reconstruction.weight"], None, ce, P, cfg, g)
    return sse, len(seq), g


def finetune_grads(x_num, x_cat, events, seq_len, label, P, cfg: NetworkConfig):
    """Cross-entropy sum over the clients, their count, and gradient sums."""
    out = client_forward(x_num, x_cat, events, seq_len, P, cfg)
    cp, ce, cf = out["_caches"]
    logits = out["logits"]
    z = logits - logits.max(1, keepdims=True)
    lse = np.log(np.exp(z).sum(1))
    y = np.asarray(label, dtype=np.int64)
    loss = float((lse - z[np.arange(len(y)), y]).sum())
    prob = np.exp(z - lse[:, None])
    dlogits = prob.copy()
    dlogits[np.arange(len(y)), y] -= 1.0
    g: dict[str, np.ndarray] = {}
    _linear_grads(out["fused"], dlogits, g, "classifier.weight", "classifier.bias")
    dfused = dlogits @ P["classifier.weight"]
    dprof, dpooled = fuse_bwd(dfused, cf, P, g)
    encode_profile_bwd(dprof, cp, P, cfg, g)
    encode_events_bwd(None, dpooled, ce, P, cfg, g)
    return loss, len(y), g


class Adam:
    """Adam with bias correction (betas 0.9 and 0.999, epsilon 1e-8)."""

    def __init__(self, lr: float, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps = lr, beta1, beta2, eps
        self.m: dict[str, np.ndarray] = {}
        self.v: dict[str, np.ndarray] = {}
        self.t: dict[str, int] = {}

    def step(self, params: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        """Update the parameters that have a gradient; the others are left untouched."""
        for name, gr in grads.items():
            if name not in self.t:
                self.t[name], self.m[name], self.v[name] = 0, np.zeros_like(gr), np.zeros_like(gr)
            self.t[name] += 1
            t, m, v = self.t[name], self.m[name], self.v[name]
            part = (1 - self.b1) * gr
            m *= self.b1
            m += part
            np.multiply(gr, 1 - self.b2, out=part)
            part *= gr
            v *= self.b2
            v += part
            # The step: lr * (m / (1 - b1^t)) / (sqrt(v / (1 - b2^t)) + eps).
            np.divide(v, 1 - self.b2 ** t, out=part)
            np.sqrt(part, out=part)
            part += self.eps
            np.divide(m, part, out=part)
            part *= self.lr / (1 - self.b1 ** t)
            params[name] = np.subtract(params[name], part, out=part)
