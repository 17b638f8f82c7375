"""The command line of the corpus jobs: `python -m meterlens.llm JOB FOLDER [options]`."""

import argparse

from meterlens import cli
from meterlens.llm.queries import JOBS

_PARAMETER_HELP = {
    "data_dir": "the folder with the tables documents, labels or pages",
    "model_file": "a SentencePiece model; if left out, the standard one in TOKENIZER_DIR",
    "tokenizer": "the JSON file of a tokenizer that drops white space; if left out, the standard one in TOKENIZER_DIR",
    "cache": "the folder of the stored token counts",
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m meterlens.llm",
        description="Preparing text corpora for training.",
    )
    cli.main(parser=cli.add_job_subcommands(parser, JOBS, _PARAMETER_HELP))
