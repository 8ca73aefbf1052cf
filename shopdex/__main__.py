"""Entry point for ``python -m shopdex`` and ``spark-submit``."""

from shopdex.cli import main

if __name__ == "__main__":
    main()
