"""The packaged export job runs from the command line with input and output paths."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

import numpy as np


def test_module_entry_point_exports_a_clustered_sample(tmp_dir):
    # made-up record lines in the 42-field layout, two well separated groups
    rnd = np.random.RandomState(1)
    lines = []
    for i in range(400):
        base = 0 if i % 2 else 1000
        nums = [str(round(base + rnd.rand(), 2)) for _ in range(38)]
        lines.append(",".join([nums[0], "tcp", "http", "SF", *nums[1:], "normal."]))
    lines.append("a broken line")
    src = os.path.join(tmp_dir, "input.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = os.path.join(tmp_dir, "out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    proc = subprocess.run([sys.executable, "-m", "quarry", src, out, "--k", "2",
                           "--fraction", "0.5", "--seed", "3"],
                          cwd=repo, env=env, capture_output=True, text=True, timeout=600)
    assert proc.returncode == 0, proc.stderr[-2000:]
    text_lines = [ln.rstrip("\n") for p in glob.glob(os.path.join(out, "lines", "part-*"))
                  for ln in open(p, encoding="utf-8")]
    assert 100 < len(text_lines) < 300
    for ln in text_lines:
        fields = ln.split(",")
        assert len(fields) == 39 and fields[0] in ("0", "1")
        float(fields[1])
