"""NumPy pixel kernels used inside Arrow batches by the image jobs.

Images are H x W x 3 uint8 arrays in B, G, R order. Every function is a pure
function of its inputs, so a retried task reproduces its output exactly. Geometric
steps share one bilinear resampler with selectable borders.
"""

from __future__ import annotations

import numpy as np


# ---------------------------------------------------------------- layout


def to_bgr3(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Decoded bytes to H x W x 3 B, G, R: grey repeated, alpha dropped."""
    a = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        return np.repeat(a, 3, axis=2)
    return a[:, :, :3]


def from_bytes(data: bytes, height: int, width: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)


def to_chw_rgb(img: np.ndarray) -> bytes:
    """H x W x 3 BGR to channels-first R, G, B planes, as bytes."""
    return np.ascontiguousarray(img[:, :, ::-1].transpose(2, 0, 1)).tobytes()


def face_box(height: int, width: int) -> tuple[int, int, int, int]:
    """The fixed face crop (y0, y1, x0, x1), scaled from y 50..512 of a 512-high image."""
    return int(np.floor(50 * height / 512 + 0.5)), height, 0, width


def model_side(height: int) -> int:
    """Side of the square model input, scaled from 224 at 512 high."""
    return int(np.floor(224 * height / 512 + 0.5))


def crop(img: np.ndarray, box: tuple[int, int, int, int]) -> np.ndarray:
    y0, y1, x0, x1 = box
    return img[y0:y1, x0:x1]


# ---------------------------------------------------------------- resampling


def _axis_coords(n_out: int, n_in: int):
    s = (np.arange(n_out) + 0.5) * n_in / n_out - 0.5
    s = np.clip(s, 0, n_in - 1)
    i0 = np.floor(s).astype(np.int64)
    i1 = np.minimum(i0 + 1, n_in - 1)
    return i0, i1, s - i0


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres, clamped edges, no antialiasing."""
    y0, y1, wy = _axis_coords(out_h, img.shape[0])
    x0, x1, wx = _axis_coords(out_w, img.shape[1])
    f = img.astype(np.float64)
    top = f[y0][:, x0] * (1 - wx)[None, :, None] + f[y0][:, x1] * wx[None, :, None]
    bot = f[y1][:, x0] * (1 - wx)[None, :, None] + f[y1][:, x1] * wx[None, :, None]
    out = top * (1 - wy)[:, None, None] + bot * wy[:, None, None]
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def _reflect101(i: np.ndarray, n: int) -> np.ndarray:
    """Reflect indices into [0, n) without repeating the edge pixel."""
    if n == 1:
        return np.zeros_like(i)
    period = 2 * (n - 1)
    i = np.mod(i, period)
    return np.where(i >= n, period - i, i)


def remap(img: np.ndarray, map_x: np.ndarray, map_y: np.ndarray, border: str = "reflect101") -> np.ndarray:
    """Sample img at (map_y, map_x) bilinearly; border 'reflect101' or 'constant' (0)."""
    h, w = img.shape[:2]
    x0 = np.floor(map_x).astype(np.int64)
    y0 = np.floor(map_y).astype(np.int64)
    wx = (map_x - x0)[..., None]
    wy = (map_y - y0)[..., None]
    f = img.astype(np.float64)

    def tap(yy, xx):
        if border == "constant":
            inside = ((yy >= 0) & (yy < h) & (xx >= 0) & (xx < w))[..., None]
            v = f[np.clip(yy, 0, h - 1), np.clip(xx, 0, w - 1)]
            return np.where(inside, v, 0.0)
        return f[_reflect101(yy, h), _reflect101(xx, w)]

    out = (
        tap(y0, x0) * (1 - wx) * (1 - wy)
        + tap(y0, x0 + 1) * wx * (1 - wy)
        + tap(y0 + 1, x0) * (1 - wx) * wy
        + tap(y0 + 1, x0 + 1) * wx * wy
    )
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def _grid(h: int, w: int):
    return np.meshgrid(np.arange(w, dtype=np.float64), np.arange(h, dtype=np.float64))


# ---------------------------------------------------------------- pixel steps


def cutout(img: np.ndarray, holes, side: int) -> np.ndarray:
    """Set side x side squares at the (x, y) top-left corners to 0 in all channels."""
    out = img.copy()
    for x, y in holes:
        out[y:y + side, x:x + side] = 0
    return out


def mirror(img: np.ndarray) -> np.ndarray:
    return img[:, ::-1]


def median_blur(img: np.ndarray, k: int) -> np.ndarray:
    """Per-channel median over a k x k window, edges repeated."""
    r = k // 2
    p = np.pad(img, ((r, r), (r, r), (0, 0)), mode="edge")
    h, w = img.shape[:2]
    stack = np.stack([p[dy:dy + h, dx:dx + w] for dy in range(k) for dx in range(k)], axis=0)
    return np.median(stack, axis=0).astype(np.uint8)


def rotate(img: np.ndarray, angle_deg: float) -> np.ndarray:
    """Rotate about the centre (positive is anticlockwise), same canvas, bilinear,
    reflected border."""
    h, w = img.shape[:2]
    cx, cy = (w - 1) / 2.0, (h - 1) / 2.0
    a = np.deg2rad(angle_deg)
    c, s = np.cos(a), np.sin(a)
    xx, yy = _grid(h, w)
    dx, dy = xx - cx, yy - cy
    return remap(img, c * dx - s * dy + cx, s * dx + c * dy + cy)


def optical_distortion(img: np.ndarray, k: float) -> np.ndarray:
    """Radial lens distortion: factor 1 + k r^2 + k r^4 around the centre, focal
    lengths (W, H), reflected border."""
    h, w = img.shape[:2]
    xx, yy = _grid(h, w)
    cx, cy = w * 0.5, h * 0.5
    x = (xx - cx) / w
    y = (yy - cy) / h
    r2 = x * x + y * y
    factor = 1 + k * r2 + k * r2 * r2
    return remap(img, x * factor * w + cx, y * factor * h + cy)


def _stretch_axis(n: int, stretches) -> np.ndarray:
    """A monotone piecewise-linear source coordinate per output index: cell i of
    the output covers a source span proportional to stretches[i]."""
    cells = len(stretches)
    edges_out = np.linspace(0, n - 1, cells + 1)
    spans = np.asarray(stretches, dtype=np.float64)
    edges_src = np.concatenate([[0.0], np.cumsum(spans)])
    edges_src = edges_src / edges_src[-1] * (n - 1)
    return np.interp(np.arange(n, dtype=np.float64), edges_out, edges_src)


def grid_distortion(img: np.ndarray, x_stretch, y_stretch) -> np.ndarray:
    h, w = img.shape[:2]
    sx = _stretch_axis(w, x_stretch)
    sy = _stretch_axis(h, y_stretch)
    mx, my = np.meshgrid(sx, sy)
    return remap(img, mx, my)


def _homography(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """3 x 3 matrix mapping the four src points onto the four dst points."""
    rows, rhs = [], []
    for (x, y), (u, v) in zip(src, dst):
        rows.append([x, y, 1, 0, 0, 0, -u * x, -u * y])
        rows.append([0, 0, 0, x, y, 1, -v * x, -v * y])
        rhs += [u, v]
    sol = np.linalg.solve(np.asarray(rows, dtype=np.float64), np.asarray(rhs, dtype=np.float64))
    return np.append(sol, 1.0).reshape(3, 3)


def perspective(img: np.ndarray, offsets) -> np.ndarray:
    """Warp so that the four corners, moved inward by `offsets` (fractions of the
    size, as (dx, dy) for top-left, top-right, bottom-right, bottom-left), fill the
    canvas; black outside."""
    h, w = img.shape[:2]
    corners = np.array([[0, 0], [w - 1, 0], [w - 1, h - 1], [0, h - 1]], dtype=np.float64)
    inward = np.array([[1, 1], [-1, 1], [-1, -1], [1, -1]], dtype=np.float64)
    off = np.abs(np.asarray(offsets, dtype=np.float64).reshape(4, 2)) * np.array([w, h])
    src = corners + inward * off
    Hm = _homography(corners, src)
    xx, yy = _grid(h, w)
    pts = np.stack([xx.ravel(), yy.ravel(), np.ones(xx.size)])
    m = Hm @ pts
    return remap(img, (m[0] / m[2]).reshape(h, w), (m[1] / m[2]).reshape(h, w), border="constant")


# ---------------------------------------------------------------- contrast (CLAHE on Lab lightness)

_M_RGB2XYZ = np.array([[0.412453, 0.357580, 0.180423], [0.212671, 0.715160, 0.072169], [0.019334, 0.119193, 0.950227]])
_WHITE = np.array([0.950456, 1.0, 1.088754])


def _srgb_to_linear(c):
    return np.where(c <= 0.04045, c / 12.92, ((c + 0.055) / 1.055) ** 2.4)


def _linear_to_srgb(c):
    c = np.clip(c, 0, 1)
    return np.where(c <= 0.0031308, c * 12.92, 1.055 * np.power(c, 1 / 2.4) - 0.055)


def _f(t):
    return np.where(t > 0.008856, np.cbrt(t), 7.787 * t + 16 / 116)


def _finv(t):
    return np.where(t > 0.206893, t**3, (t - 16 / 116) / 7.787)


def bgr_to_lab(img: np.ndarray) -> np.ndarray:
    rgb = _srgb_to_linear(img[:, :, ::-1].astype(np.float64) / 255.0)
    xyz = rgb @ _M_RGB2XYZ.T / _WHITE
    fx, fy, fz = _f(xyz[..., 0]), _f(xyz[..., 1]), _f(xyz[..., 2])
    return np.stack([116 * fy - 16, 500 * (fx - fy), 200 * (fy - fz)], axis=-1)


def lab_to_bgr(lab: np.ndarray) -> np.ndarray:
    fy = (lab[..., 0] + 16) / 116
    fx = fy + lab[..., 1] / 500
    fz = fy - lab[..., 2] / 200
    xyz = np.stack([_finv(fx), _finv(fy), _finv(fz)], axis=-1) * _WHITE
    rgb = _linear_to_srgb(xyz @ np.linalg.inv(_M_RGB2XYZ).T)
    return np.clip(np.floor(rgb[:, :, ::-1] * 255 + 0.5), 0, 255).astype(np.uint8)


def clahe_channel(ch: np.ndarray, clip: float, grid: int = 8) -> np.ndarray:
    """Contrast-limited adaptive histogram equalisation of one uint8 channel:
    per-tile histograms clipped at clip * tile_area / 256, the excess spread evenly,
    tile maps blended bilinearly between tile centres."""
    h, w = ch.shape
    th, tw = -(-h // grid), -(-w // grid)
    ph, pw = th * grid - h, tw * grid - w
    p = np.pad(ch, ((0, ph), (0, pw)), mode="reflect") if (ph or pw) and min(h, w) > 1 else np.pad(ch, ((0, ph), (0, pw)), mode="edge")
    area = th * tw
    limit = max(clip * area / 256.0, 1.0)
    tiles = p.reshape(grid, th, grid, tw).transpose(0, 2, 1, 3).reshape(grid * grid, area)
    idx = np.arange(grid * grid)[:, None] * 256 + tiles.astype(np.int64)
    hist = np.bincount(idx.ravel(), minlength=grid * grid * 256).reshape(grid * grid, 256).astype(np.float64)
    excess = np.maximum(hist - limit, 0).sum(axis=1, keepdims=True)
    hist = np.minimum(hist, limit) + excess / 256.0
    luts = np.clip(np.cumsum(hist, axis=1) * 255.0 / area, 0, 255).reshape(grid, grid, 256)
    fy = (np.arange(h) + 0.5) / th - 0.5
    fx = (np.arange(w) + 0.5) / tw - 0.5
    y0 = np.clip(np.floor(fy).astype(int), 0, grid - 1)
    x0 = np.clip(np.floor(fx).astype(int), 0, grid - 1)
    y1 = np.minimum(y0 + 1, grid - 1)
    x1 = np.minimum(x0 + 1, grid - 1)
    wy = np.clip(fy - y0, 0, 1)[:, None]
    wx = np.clip(fx - x0, 0, 1)[None, :]
    v = ch.astype(np.int64)
    Y0, X0 = np.meshgrid(y0, x0, indexing="ij")
    Y1, X1 = np.meshgrid(y1, x1, indexing="ij")
    out = (
        luts[Y0, X0, v] * (1 - wx) * (1 - wy) + luts[Y0, X1, v] * wx * (1 - wy)
        + luts[Y1, X0, v] * (1 - wx) * wy + luts[Y1, X1, v] * wx * wy
    )
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def clahe(img: np.ndarray, clip: float, grid: int = 8) -> np.ndarray:
    """CLAHE on the lightness of Lab, colour kept."""
    lab = bgr_to_lab(img)
    L8 = np.clip(np.floor(lab[..., 0] * 255 / 100 + 0.5), 0, 255).astype(np.uint8)
    lab[..., 0] = clahe_channel(L8, clip, grid).astype(np.float64) * 100 / 255
    return lab_to_bgr(lab)


def centre_crop(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    h, w = img.shape[:2]
    out_h, out_w = min(out_h, h), min(out_w, w)
    y = (h - out_h) // 2
    x = (w - out_w) // 2
    return img[y:y + out_h, x:x + out_w]


def paste_box(own: bytes, partner: bytes, side: int, box) -> bytes:
    """CHW tensors: the partner's pixels inside [x1, x2) x [y1, y2), own elsewhere.
    A partner of another size is resized to the own side first."""
    x1, y1, x2, y2 = box
    a = np.frombuffer(own, dtype=np.uint8).reshape(3, side, side).copy()
    b = np.frombuffer(partner, dtype=np.uint8)
    if b.size != a.size:
        ps = int(round((b.size // 3) ** 0.5))
        b = resize_bilinear(b.reshape(3, ps, ps).transpose(1, 2, 0), side, side).transpose(2, 0, 1)
    else:
        b = b.reshape(3, side, side)
    a[:, y1:y2, x1:x2] = b[:, y1:y2, x1:x2]
    return a.tobytes()
