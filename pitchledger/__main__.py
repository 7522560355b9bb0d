from pitchledger.cli import main

main()
