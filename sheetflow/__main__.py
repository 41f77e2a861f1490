from sheetflow.cli import main

main()
