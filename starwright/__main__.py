from starwright.cli import main

main()
