"""``python -m wardflow``: see ``wardflow.cli``."""

from wardflow.cli import main

raise SystemExit(main())
