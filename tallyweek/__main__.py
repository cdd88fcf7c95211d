from tallyweek.cli import main

main()
