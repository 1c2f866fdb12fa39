"""Named jobs for the command line: ``python -m saleslake <job> <tables_dir>``.

A job is any public function of the modules below that takes a session and a tables folder.
"""

from __future__ import annotations

import inspect

from saleslake.plans import analytics, appends, history, incremental, lake, marts, pipeline, quality, restore, snapshots

QUERIES = {
    name: job
    for module in (analytics, appends, history, incremental, lake, marts, pipeline, quality, restore, snapshots)
    for name, job in vars(module).items()
    if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]
}
