from rowtrail.cli import main

main()
