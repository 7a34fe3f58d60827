from tabflow.cli import main

main()
