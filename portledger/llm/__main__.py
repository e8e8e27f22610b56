from portledger.cli import main
from portledger.job_index import jobs_of
from portledger.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_of(jobs))
