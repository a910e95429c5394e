import io
import re
from pathlib import Path

from pactmill.__main__ import get_available_jobs

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


def test_every_job_is_listed():
    assert [name for name in get_available_jobs() if f"`{name}`" not in README] == []


def test_examples_run(spark, small_dir, tmp_path, capsys):
    def fake_opener(request, timeout):
        # Return a stub response without making a network request.
        return io.BytesIO(b'{"choices": [{"message": {"content": "a made-up reply"}}]}')

    (tmp_path / "landing").mkdir()
    namespace = {
        "spark": spark,
        "data_dir": small_dir,
        "target": str(tmp_path / "warehouse"),
        "landing_dir": str(tmp_path / "landing"),
        "server": {"url": "http://models.invalid", "model": "m", "opener": fake_opener},
    }
    for example in re.findall("```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    namespace["query"].stop()
    assert "a made-up reply" in capsys.readouterr().out
