from foldwise.cli import get_module_jobs, main
from foldwise.llm import jobs

main(jobs=get_module_jobs(jobs))
