"""Entry point for spark-submit, which cannot run `python -m plumbline`. Takes the same options."""

from plumbline.cli import main

if __name__ == "__main__":
    main()
